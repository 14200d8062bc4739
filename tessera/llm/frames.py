"""DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Rows of two or three longs that every executor can hold as a broadcast table (about 100 MB).
BROADCAST_ROWS = 2_000_000


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    Later steps read the stored rows, so a lost executor costs a read and not the work before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS, *, lists: str | None = None, texts: str | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` narrow rows, else unchanged for a shuffled join.

    With ``lists``, the values in that array column are counted, too; with ``texts``, that text column may hold 32 bytes for
    each of the ``rows``.  ``df`` should be a stored table.
    """
    if df.limit(rows + 1).count() > rows:
        return df
    if texts and (df.agg(F.sum(F.octet_length(texts))).first()[0] or 0) > 32 * rows:
        return df
    return df if lists and (df.agg(F.sum(F.size(lists))).first()[0] or 0) > rows else F.broadcast(df)


def fresh(df: DataFrame, name: str) -> str:
    """A column name based on ``name`` that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def split_words(text: Column, also: str = "") -> Column:
    """The words of a text, parted by ASCII white space and the characters in ``also``.

    Replacing single characters and splitting at blanks is several times faster than a regular expression.
    """
    for c in "\t\n\x0b\f\r" + also:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")
