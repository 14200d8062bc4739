"""Data-quality rules: warn (count), drop, fail, quarantine, and per-day scores.

A rule is a name and a boolean Column.  A NULL result counts as a violation,
so every rule is evaluated as ``coalesce(predicate, false)``.  All counting is
one aggregate with ``count_if`` per rule, which Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


class ExpectationFailed(Exception):
    """Raised when a fail-action rule is violated; the target is left untouched."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        super().__init__("expectation failed: " + ", ".join(f"{k}={v}" for k, v in counts.items()))


def passes(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, violations, rows (all input rows).  Every row is kept upstream."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~passes(pred)).alias(f"_v{i}") for i, (_, pred) in enumerate(rules)]
    totals = df.agg(*aggs)
    stacked = ", ".join(f"'{name}', _v{i}" for i, (name, _) in enumerate(rules))
    return totals.select(
        F.expr(f"stack({len(rules)}, {stacked}) as (rule, violations)"),
        F.col("_rows").alias("rows"),
    )


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` (sorted names of failed rules, empty when good) and ``valid``."""
    names = sorted(rules, key=lambda r: r[0])
    failed = F.array_compact(F.array(*[F.when(~passes(pred), F.lit(name)) for name, pred in names]))
    return df.withColumn("failed_rules", failed).withColumn("valid", F.size("failed_rules") == 0)


def write_split(flagged: DataFrame, path: str) -> DataFrame:
    """Write rows flagged by ``with_failed_rules`` as two tables in one pass, and return both together.

    Good rows are the table ``<path>/valid=true``; ``<path>/valid=false`` is the quarantine, whose rows name the rules they failed.
    """
    flagged.write.mode("overwrite").partitionBy("valid").parquet(path)
    return flagged.sparkSession.read.schema(flagged.schema).parquet(path).select(*flagged.columns)


def expect_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every rule."""
    cond = F.lit(True)
    for _, pred in rules:
        cond = cond & passes(pred)
    return df.where(cond)


def expect_or_fail(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate before anything is written: raise ExpectationFailed on any violation, else return ``df``."""
    counts = {r["rule"]: r["violations"] for r in violation_counts(df, rules).collect()}
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise ExpectationFailed(bad)
    return df


def daily_rates(df: DataFrame, rules: Sequence[Rule], day: Column, *, all_rule: str = "all_rules") -> DataFrame:
    """Per day and rule: rows, failures, error_rate, pass_rate; plus a rule passing only if all pass."""
    every = F.lit(True)
    for _, pred in rules:
        every = every & passes(pred)
    named = list(rules) + [(all_rule, every)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(~passes(pred)).alias(f"_v{i}") for i, (_, pred) in enumerate(named)]
    per_day = df.groupBy(day.alias("load_day")).agg(*aggs)
    stacked = ", ".join(f"'{name}', _v{i}" for i, (name, _) in enumerate(named))
    out = per_day.select("load_day", "rows", F.expr(f"stack({len(named)}, {stacked}) as (rule, failures)"))
    rate = F.col("failures").cast("double") / F.col("rows").cast("double")
    return out.select(
        "load_day", "rule", "rows", "failures", rate.alias("error_rate"), (F.lit(1.0) - rate).alias("pass_rate")
    )


def key_violations(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Keys that are NULL in any part or occur in more than one row.

    Rows are first collapsed to distinct full rows with their multiplicity,
    then to keys, so a hot key is combined map-side at both steps.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    return per_key.where(null_part | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        key_text.alias("key_text"),
        "rows",
        "distinct_rows",
        F.when(null_part, "null_key").otherwise("duplicate").alias("reason"),
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, relation: str) -> DataFrame:
    """One row: relation, orphan_rows, orphan_keys for non-NULL child values missing from the parent."""
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    parents = parent.select(F.col(parent_column).alias("_k")).distinct()
    missing = values.join(parents, "_k", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")
