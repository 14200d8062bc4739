"""Purchase lines: quality rules, the silver upsert and load reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cleanse import file_date
from tessera.operators.keyed import latest_per_key
from tessera.operators.ordering import exact_percentiles
from tessera.operators.quality import Rule, passes
from tessera.session import checkpoint_root

PURCHASE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "transaction_date",
    "total_price",
    "channel",
    "source_file",
]


def with_reference_flags(purchases: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``_known_customer``, ``_known_product`` and ``_known_store`` (true when the parent row exists).

    Each dimension contributes only its distinct keys, stored first: Spark then knows their size, broadcasts them if it
    allows, and otherwise can split the partition of a customer who holds a large share of all purchases.
    """
    checkpoint_root(purchases.sparkSession)
    out = purchases
    for flag, col, dim, dim_col in (
        ("_known_customer", "customer_id", shoppers, "customer_id"),
        ("_known_product", "product_id", products, "product_id"),
        ("_known_store", "store_id", stores, "store_id"),
    ):
        keys = dim.select(F.col(dim_col).alias(col)).where(F.col(col).isNotNull()).distinct().checkpoint().withColumn(flag, F.lit(True))
        out = out.join(keys, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def purchase_rules() -> list[Rule]:
    """The six landing rules.  Reference-presence rules need ``with_reference_flags`` first."""
    return [
        ("customer_present", F.col("customer_id").isNotNull()),
        ("quantity_positive", F.col("quantity") > 0),
        ("price_present", F.col("total_price").isNotNull()),
        ("known_customer", F.col("_known_customer")),
        ("known_product", F.col("_known_product")),
        ("known_store", F.col("_known_store")),
    ]


def silver_order() -> list[Column]:
    """Which landed version of a transaction wins: later file date, then file name, then larger price."""
    return [file_date("source_file"), F.col("source_file"), F.col("total_price")]


def silver_valid() -> Column:
    return passes(F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & F.col("total_price").isNotNull())


def latest_versions(purchases: DataFrame) -> DataFrame:
    """The winning landed row of every transaction, before validation."""
    return latest_per_key(purchases.select(*PURCHASE_COLUMNS), ["transaction_id"], silver_order())


def silver_purchases(purchases: DataFrame) -> DataFrame:
    """One current, valid, typed row per transaction.

    The latest version wins even when it is invalid (then the transaction is
    dropped; an older version is never used instead).  Money becomes
    DECIMAL(18,2), rounded half up.
    """
    latest = latest_versions(purchases)
    return latest.where(silver_valid()).withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))


def drop_price_outliers(silver: DataFrame, reach: float = 1.5) -> DataFrame:
    """Silver rows whose price lies within ``reach`` interquartile ranges of the quartiles.  ``silver`` is read twice."""
    (q1, q3), n = exact_percentiles(silver, "total_price", [0.25, 0.75], tiebreak=[F.col("transaction_id")])
    if n == 0:
        return silver
    spread = reach * (q3 - q1)
    return silver.where(F.col("total_price").cast("double").between(q1 - spread, q3 + spread))


def judge_prices(silver: DataFrame, products: DataFrame, low: float | None = 0.7, high: float | None = 1.03) -> DataFrame:
    """Silver rows with their list ``price``, the ``ratio`` of the paid unit price to it, and the ``side`` of the band they lie on.

    ``side`` is below, above, or NULL inside the band, whose bounds belong to it; None leaves a side open.  Sales of products
    without a positive list price can't be judged and count as inside.
    """
    listed = products.select("product_id", F.col("price").cast("double").alias("price"))
    priced = F.when(F.col("price") > 0, F.col("total_price").cast("double") / F.col("quantity") / F.col("price"))
    side = F.lit(None).cast("string")
    if high is not None:
        side = F.when(F.col("ratio") > high, "above").otherwise(side)
    if low is not None:
        side = F.when(F.col("ratio") < low, "below").otherwise(side)
    return silver.join(listed, "product_id", "left").withColumn("ratio", F.round(priced, 6)).withColumn("side", side)


def rollback_changes(purchases: DataFrame, taken: Column) -> DataFrame:
    """Transactions whose silver row changes when the ``taken`` rows are treated as never landed.

    ``change`` is removed, restored or reverted; the other columns are the row that remains, or the removed one.  Only
    transactions with a taken row can change, so no others are compared.
    """
    touched = purchases.where(taken).select("transaction_id").distinct()
    rows = purchases.join(touched, "transaction_id", "left_semi")
    before = silver_purchases(rows).select("transaction_id", F.struct(*PURCHASE_COLUMNS).alias("_before"))
    after = silver_purchases(rows.where(~passes(taken))).select("transaction_id", F.struct(*PURCHASE_COLUMNS).alias("_after"))
    both = before.join(after, "transaction_id", "full_outer").where(~F.col("_before").eqNullSafe(F.col("_after")))
    change = F.when(F.col("_after").isNull(), "removed").when(F.col("_before").isNull(), "restored").otherwise("reverted")
    return both.select(change.alias("change"), F.coalesce("_after", "_before").alias("_row")).select(
        "_row.transaction_id", "change", *[f"_row.{c}" for c in PURCHASE_COLUMNS[1:]]
    )


def reconcile_loads(purchases: DataFrame, silver: DataFrame) -> DataFrame:
    """Per landed file: landed, silver, invalid, superseded and unexplained row counts.

    ``silver`` is the stored silver table; ``invalid`` and ``superseded`` are
    derived independently from the raw rows, so ``unexplained`` is a real check.
    """
    raw = purchases.select(*PURCHASE_COLUMNS)
    # One sort per transaction marks the row that counts; it comes first in the order that silver keeps the largest of.
    rest = [F.col(c) for c in PURCHASE_COLUMNS if c != "transaction_id"]
    newest = Window.partitionBy("transaction_id").orderBy(*[o.desc_nulls_last() for o in [*silver_order(), *rest]])
    counted = raw.withColumn("_counts", F.row_number().over(newest) == 1).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("_counts") & ~silver_valid()).alias("invalid"),
        F.count_if(~F.col("_counts")).alias("superseded"),
    )
    in_silver = silver.groupBy("source_file").agg(F.count(F.lit(1)).alias("silver"))
    kept = F.coalesce("silver", F.lit(0)).cast("bigint")
    return counted.join(in_silver, "source_file", "left").select(
        "source_file", "landed", kept.alias("silver"), "invalid", "superseded",
        (F.col("landed") - kept - F.col("invalid") - F.col("superseded")).alias("unexplained"),
    )
