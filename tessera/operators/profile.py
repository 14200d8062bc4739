"""Column profiles, histogram counts, pairwise correlations and simple imputation.

Each statistic is one aggregate pass over the table; exact quartiles use the
distributed ranking in ``ordering``; only one row per column reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType

from tessera.operators.ordering import exact_percentiles

NUMERIC = (IntegerType, LongType, DoubleType, FloatType, ShortType)

PROFILE_SCHEMA = (
    "column_name string, data_type string, rows bigint, non_null bigint, mean double, stddev double, "
    "min double, p25 double, p50 double, p75 double, max double"
)


def profile(df: DataFrame, *, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per column: Spark type name, rows, non-NULL count and, for numbers, summary statistics."""
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"_nn{i}"))
        if f.name in numeric:
            x = F.col(f.name).cast("double")
            aggs += [F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_sd{i}"), F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}")]
    stats = df.agg(*aggs).first()
    rows = []
    for i, f in enumerate(fields):
        base = [f.name, f.dataType.simpleString(), stats["_rows"], stats[f"_nn{i}"]]
        if f.name in numeric:
            (p25, p50, p75), _ = exact_percentiles(df, f.name, [0.25, 0.5, 0.75], tiebreak=[F.col(c) for c in tiebreak])
            base += [stats[f"_mean{i}"], stats[f"_sd{i}"], stats[f"_min{i}"], p25, p50, p75, stats[f"_max{i}"]]
        else:
            base += [None] * 7
        rows.append(tuple(base))
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)


def _bin(x: Column, lo, hi, bins: int) -> Column:
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.lit(1)
    raw = F.floor((x.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(bins)) + 1
    return F.least(raw, F.lit(bins)).cast("int")


def histograms(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """One-column bin counts of x and y, and two-column counts of (x, y), equal-width bins over min..max."""
    b = df.agg(F.min(x).alias("xl"), F.max(x).alias("xh"), F.min(y).alias("yl"), F.max(y).alias("yh")).first()
    xb, yb = _bin(F.col(x), b["xl"], b["xh"], bins), _bin(F.col(y), b["yl"], b["yh"], bins)
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    one_x = df.where(F.col(x).isNotNull()).groupBy(xb.alias("x_bin")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(x).alias("x_column"), "x_bin", null_s.alias("y_column"), null_i.alias("y_bin"), "rows")
    one_y = df.where(F.col(y).isNotNull()).groupBy(yb.alias("x_bin")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(y).alias("x_column"), "x_bin", null_s.alias("y_column"), null_i.alias("y_bin"), "rows")
    two = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(xb.alias("x_bin"), yb.alias("y_bin")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(x).alias("x_column"), "x_bin", F.lit(y).alias("y_column"), "y_bin", "rows")
    return one_x.unionByName(one_y).unionByName(two)


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each over the rows where both are present (one pass)."""
    aggs = []
    pairs = [(a, b) for a in cols for b in cols]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"r{i}"),
        ]
    row = df.agg(*aggs).first()
    out = [(a, b, row[f"n{i}"], row[f"r{i}"] if row[f"n{i}"] >= 2 else None) for i, (a, b) in enumerate(pairs)]
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, n bigint, corr double")


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs by the column mean of the non-NULL values (means come from one aggregate)."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.select(*[F.coalesce(F.col(c), F.lit(means[c])).alias(c) if c in cols else F.col(c) for c in df.columns])


def column_mode(df: DataFrame, col: str):
    """Most frequent non-NULL value; the smallest on a tie (a distributed top-1 over value counts)."""
    top = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(col).asc())
        .limit(1)
        .first()
    )
    return None if top is None else top[col]


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    modes = {c: column_mode(df, c) for c in cols}
    return df.select(*[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) if c in cols else F.col(c) for c in df.columns])
