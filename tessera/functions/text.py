"""Text expressions: Unicode name normalisation (Arrow-batched) and Markdown heading patterns."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalize_text(s: str | None) -> str | None:
    """NFKC (folds half-width kana and full-width letters, digits, spaces), trim, single spaces, lower case."""
    if s is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFKC", s)).strip().lower()


@pandas_udf(StringType())
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(normalize_text, na_action="ignore")


def normalized_name(c: Column | str) -> Column:
    """Spark has no Unicode normalisation built in, so NFKC runs in an Arrow-batched pandas UDF."""
    return _normalize_batch(F.col(c) if isinstance(c, str) else c)


# A Markdown heading line: 1 to 4 '#' then a space, at the start of a line.
HEADING_LINE = r"^#{1,4} "
SECTION_SPLIT = r"(?m)(?=^#{1,4} )"
