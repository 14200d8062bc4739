"""Match product names to official master names through width, spacing, English and abbreviated forms of their words."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import normalize_text


class TooManyAliases(ValueError):
    """The alias table is too long to send to every task."""


def _is_latin(ch: str) -> bool:
    return "a" <= ch <= "z"


class WordReader:
    """Spells names in official words, without blanks, so that all variants of a name get one key.

    An alias can be the start of a longer word, so a name is read as a whole: the reading that leaves the fewest
    characters unexplained wins, then the one with the fewest aliases.  A Latin alias never matches inside a Latin word.
    """

    def __init__(self, aliases: Iterable[tuple[str, str]]):
        # Sorted, so that two spellings of one alias always resolve alike.
        pairs = sorted((normalize_text(a), normalize_text(w)) for a, w in aliases if a and w)
        self.forms = {a: (1, w.replace(" ", "")) for a, w in reversed(pairs) if a}
        self.forms |= {w: (0, w.replace(" ", "")) for _, w in pairs if w}
        self.lengths = sorted({len(f) for f in self.forms})

    def key(self, name: str | None) -> str | None:
        text = normalize_text(name)
        if not text:
            return None
        n = len(text)
        # best[i]: (unexplained characters, aliases, length of the first piece, what it stands for) for text[i:].
        best = [(0, 0, 0, "")] * (n + 1)
        for i in range(n - 1, -1, -1):
            left, used, _, _ = best[i + 1]
            choice = (left + (text[i] != " "), used, 1, text[i].strip())
            for size in self.lengths:
                end = i + size
                if end > n:
                    break
                found = self.forms.get(text[i:end])
                cuts_word = i and _is_latin(text[i - 1]) and _is_latin(text[i])
                cuts_word = cuts_word or (end < n and _is_latin(text[end - 1]) and _is_latin(text[end]))
                if found and not cuts_word and (best[end][0], best[end][1] + found[0]) < choice[:2]:
                    choice = (best[end][0], best[end][1] + found[0], size, found[1])
            best[i] = choice
        out, i = [], 0
        while i < n:
            out.append(best[i][3])
            i += best[i][2]
        return "".join(out)


def word_reader(aliases: DataFrame, limit: int = 100_000) -> WordReader:
    """The reader for a table of ``alias`` and ``word``.  Every task gets the table, so more than ``limit`` rows are refused."""
    rows = aliases.select("alias", "word").limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyAliases(f"more than {limit} aliases")
    return WordReader((r["alias"], r["word"]) for r in rows)


def name_key(reader: WordReader, name: str) -> Column:
    @F.pandas_udf("string")
    def keys(names: pd.Series) -> pd.Series:
        return names.map(reader.key, na_action="ignore")

    return keys(F.col(name))


def shortened(key: str, errors: int) -> list[str]:
    """``key`` and all that is left of it without one to ``errors`` of its characters."""
    found = latest = {key}
    for _ in range(errors):
        latest = {k[:i] + k[i + 1 :] for k in latest for i in range(len(k))}
        found = found | latest
    return sorted(found)


def allowed_errors(length: int) -> int:
    """Typing errors that a name may have: none in short ones, where they would make another name, and two in long ones."""
    return 0 if length < 6 else 1 if length < 10 else 2


def nearest_keys(unknown: DataFrame, official: DataFrame) -> DataFrame:
    """For each ``_key`` of ``unknown``, the official key with the fewest typing errors: ``_key``, ``_near`` and ``errors``.

    Two names at most n errors apart agree once each has lost at most n characters, so they meet in an equi-join on what is
    left, and the edit distance decides.  Digits must be equal: a name with another number is another product.  Ties go to
    the smaller master id.
    """

    @F.pandas_udf("array<string>")
    def variants(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: shortened(k, allowed_errors(len(k))))

    def spelled(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("*", F.regexp_replace("_key", "[^0-9]", "").alias("_digits")).select(*columns, "_digits", F.explode(variants("_key")).alias("_left"))

    left = spelled(unknown.select("_key").distinct(), "_key")
    right = spelled(official, "_key", "master_id").withColumnRenamed("_key", "_near")
    errors = F.levenshtein("_key", "_near")
    shorter = F.least(F.length("_key"), F.length("_near"))
    most = F.when(shorter < 6, 0).when(shorter < 10, 1).otherwise(2)
    met = left.join(right, ["_digits", "_left"]).select("_key", "_near", "master_id", errors.alias("errors")).where(F.col("errors") <= most)
    return met.groupBy("_key").agg(F.min(F.struct("errors", "master_id", "_near")).alias("_b")).select("_key", "_b._near", "_b.errors")


def match_master(normalized: DataFrame, masters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every normalized product with its master record, or NULLs when no master has its name.

    Names that no master has as they are may hold a few typing errors.  A master registered twice counts under its smallest
    id.  ``name_distance`` is the edit distance of the two names.
    """
    reader = word_reader(aliases)
    official = masters.select("master_id", "master_name", name_key(reader, "master_name").alias("_key")).where("_key is not null")
    official = official.groupBy("_key").agg(F.min(F.struct("master_id", "master_name")).alias("_m")).select("_key", "_m.*")
    # Each spelling is read once, however many products have it.
    keys = normalized.select("original_name").distinct().withColumn("_key", name_key(reader, "original_name"))
    exact = keys.join(official, "_key", "left")
    near = nearest_keys(exact.where("master_id is null and _key is not null"), official)
    mended = near.join(official.withColumnRenamed("_key", "_near"), "_near").select("_key", F.struct("master_id", "master_name").alias("_n"))
    found = exact.join(mended, "_key", "left").select(
        "original_name", F.coalesce("master_id", "_n.master_id").alias("master_id"), F.coalesce("master_name", "_n.master_name").alias("master_name")
    )
    return normalized.join(found, "original_name", "left").select(
        "product_id", "original_name", "normalized_name", "master_id", "master_name",
        F.levenshtein("original_name", "master_name").alias("name_distance"),
    )
