"""Cleansing expressions.  All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the gender values the shopper export uses.
GENDER_VALUES = ("Male", "Female", "Other")

_EDGE_SPACE = r"^[\s\x{3000}]+|[\s\x{3000}]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, ASCII and full-width (U+3000); inner spaces stay."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def canonical_gender(c: Column | str) -> Column:
    """Trimmed, case-insensitive match to Male, Female or Other in that spelling; anything else is NULL."""
    folded = F.lower(trim_space(c))
    out = F.lit(None).cast("string")
    for value in GENDER_VALUES:
        out = F.when(folded == value.lower(), F.lit(value)).otherwise(out)
    return out


def plausible_age(c: Column | str, low: int = 1, high: int = 119) -> Column:
    """The age when it lies in [low, high], else NULL."""
    c = col_of(c)
    return F.when(c.between(low, high), c)


def file_date(source_file: Column | str) -> Column:
    """The yyyyMMdd date embedded in a landed file name, as a DATE (NULL when absent)."""
    digits = F.regexp_extract(col_of(source_file), r"(\d{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def number_from_text(c: Column | str, to: str = "double") -> Column:
    """Trimmed text read as a number; blanks, N/A and other non-numbers become NULL."""
    return F.expr(f"try_cast(trim({_sql(c)}) as {to})") if isinstance(c, str) else F.trim(c).try_cast(to)


def _sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def month_text(date_col: Column | str) -> Column:
    """Calendar month of a date as yyyy-MM text."""
    return F.date_format(col_of(date_col), "yyyy-MM")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
