"""Retail jobs: silver purchases, the enriched table, gold marts and purchase quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleanse import file_date, month_text
from tessera.operators import marts, names, purchases as pur, quality, text
from tessera.operators.ordering import number_rows
from tessera.session import work_dir
from tessera.sources.tables import Tables
from tessera.streaming import ingest


def _silver(t: Tables) -> DataFrame:
    return pur.silver_purchases(t.purchases)


def stored_silver(spark: SparkSession, t: Tables) -> DataFrame:
    """Silver written once, for jobs that read it more than once."""
    path = work_dir(spark, "silver")
    _silver(t).write.parquet(path)
    return spark.read.parquet(path)


def purchases_silver_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver purchases: one current, valid, typed row per transaction_id."""
    return _silver(Tables(spark, root))


def sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.enrich(_silver(t), t.shoppers, t.products, t.stores)


def _with_category(t: Tables) -> DataFrame:
    # The gold cube needs only the category; joining the other dimensions
    # would add shuffles without changing a row (the joins are left joins on unique keys).
    return _silver(t).join(t.products.select("product_id", "category"), "product_id", "left")


def monthly_store_category_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_store_category_sales(_with_category(Tables(spark, root)))


def segment_spending(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    people = marts.cleanse_shoppers(t.shoppers).select("customer_id", "age", "gender", "membership")
    return marts.segment_spending(_silver(t).join(people, "customer_id", "left"))


def product_sales_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.product_sales_reviews(_silver(t), t.reviews)


def rating_sales_quadrants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.rating_sales_quadrants(marts.product_sales_reviews(_silver(t), t.reviews))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_summary(_silver(Tables(spark, root)))


def store_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.store_monthly_summary(_silver(Tables(spark, root)))


def sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    located = _silver(t).join(t.stores.select("store_id", "location"), "store_id", "left")
    return marts.sales_ranking(located, k=10)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_trend(stored_silver(spark, Tables(spark, root)))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return marts.rfm_segments(stored_silver(spark, Tables(spark, root)))


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_ltv(_silver(Tables(spark, root)))


def abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return marts.abc_classes(stored_silver(spark, Tables(spark, root)))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    return marts.seasonality(_silver(Tables(spark, root)))


def inventory_cover(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.inventory_cover(t.stock_levels, stored_silver(spark, t))


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    """Profit, profit rate and share of total profit per product sold; NULL where no unit cost is known."""
    t = Tables(spark, root)
    return marts.product_margin(stored_silver(spark, t), t.unit_costs)


def _flagged(t: Tables) -> DataFrame:
    return pur.with_reference_flags(t.purchases, t.shoppers, t.products, t.stores)


def purchase_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.violation_counts(_flagged(Tables(spark, root)), pur.purchase_rules())


def purchase_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean and the quarantined purchase rows as two tables, and return both."""
    flagged = quality.with_failed_rules(_flagged(Tables(spark, root)), pur.purchase_rules())
    flagged = flagged.select(*pur.PURCHASE_COLUMNS, "failed_rules", "valid")
    return quality.write_split(flagged, out or work_dir(spark, "purchases-split"))


def daily_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_rates(_flagged(Tables(spark, root)), pur.purchase_rules(), file_date("source_file"))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [
        quality.key_violations(t.purchases, "purchases", ["transaction_id"]),
        quality.key_violations(t.reviews, "reviews", ["review_id"]),
        quality.key_violations(t.stock_levels, "stock_levels", ["store_id", "product_id"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Child-to-parent references checked for orphans: (child table, column, parent table, column).
REFERENCES = [
    ("purchases", "customer_id", "shoppers", "customer_id"),
    ("purchases", "product_id", "products", "product_id"),
    ("purchases", "store_id", "stores", "store_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "customer_id", "shoppers", "customer_id"),
    ("stock_levels", "product_id", "products", "product_id"),
    ("stock_levels", "store_id", "stores", "store_id"),
]


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = None
    for child, col, parent, pcol in REFERENCES:
        part = quality.orphans(getattr(t, child), col, getattr(t, parent), pcol, f"{child}.{col}>{parent}.{pcol}")
        out = part if out is None else out.unionByName(part)
    return out


def dedupe_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).reviews.dropDuplicates(["review_id"])


def purchase_outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    return pur.drop_price_outliers(stored_silver(spark, Tables(spark, root)))


def outlier_fences_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from Spark's bounded-error quantile summary (rank error about 1/accuracy of n)."""
    silver = _silver(Tables(spark, root))
    q = silver.agg(
        F.percentile_approx(F.col("total_price").cast("double"), [0.25, 0.75], accuracy).alias("q"),
        F.count("total_price").alias("n"),
    )
    q = q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"), "n")
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("low"), (F.col("q3") + 1.5 * iqr).alias("high"), "n"
    )


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pur.reconcile_loads(t.purchases, _silver(t))


def retail_load_rollback(
    spark: SparkSession,
    root: str,
    first: dt.date = dt.date(2025, 6, 1),
    last: dt.date = dt.date(2025, 6, 30),
    out: str | None = None,
) -> DataFrame:
    """Take back the purchase files dated ``first`` to ``last`` and return the transactions that this changes.

    ``<out>/silver`` gets silver as if those files had never landed, and ``<out>/gold`` the monthly sales built on it.
    """
    t = Tables(spark, root)
    path = out or work_dir(spark, "load-rollback")
    taken = file_date("source_file").between(F.lit(first), F.lit(last))
    pur.silver_purchases(t.purchases.where(~quality.passes(taken))).write.mode("overwrite").parquet(f"{path}/silver")
    categories = t.products.select("product_id", "category")
    silver = spark.read.parquet(f"{path}/silver").join(categories, "product_id", "left")
    marts.monthly_store_category_sales(silver).write.mode("overwrite").parquet(f"{path}/gold")
    return pur.rollback_changes(t.purchases, taken)


def clean_monthly_sales(
    spark: SparkSession, landing: str, schema: str, out: str, products: DataFrame, masters: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Load the purchase files in ``landing`` that are new, cleanse all that were loaded, and sum sales per month and product.

    Writes ``<out>/bronze`` (every landed row), ``<out>/silver`` (one row per valid transaction with a usual price, under the
    official product name or, for products without one, their normalized name) and ``<out>/gold``, which is returned.
    """
    ingest.ingest_csv(spark, landing, f"{out}/bronze", f"{out}/checkpoint", schema)
    current = pur.silver_purchases(ingest.read_table(spark, f"{out}/bronze"))
    matched = names.match_master(text.normalize_products(products), masters, aliases)
    named = matched.select("product_id", F.coalesce("master_name", "normalized_name").alias("product_name"))
    usual = pur.drop_price_outliers(current.checkpoint(eager=True))
    usual.join(named, "product_id", "left").write.mode("overwrite").parquet(f"{out}/silver")
    sales = spark.read.parquet(f"{out}/silver").groupBy(month_text("transaction_date").alias("month"), "product_name")
    gold = sales.agg(
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    )
    gold.write.mode("overwrite").parquet(f"{out}/gold")
    return spark.read.parquet(f"{out}/gold")


def price_band_outliers(
    spark: SparkSession, root: str, low: float | None = 0.7, high: float | None = 1.03, out: str | None = None
) -> DataFrame:
    """Sales whose paid unit price is outside ``low`` to ``high`` times the list price.

    All other silver rows are written to ``<out>/accepted``, and the returned ones to ``<out>/outliers``.
    """
    t, out = Tables(spark, root), out or work_dir(spark, "price-band")
    judged = pur.judge_prices(_silver(t), t.products, low, high).checkpoint(eager=True)
    judged.where("side is null").select(*pur.PURCHASE_COLUMNS).write.mode("overwrite").parquet(f"{out}/accepted")
    columns = ["transaction_id", "product_id", "quantity", "total_price", "price", "ratio", "side"]
    judged.where("side is not null").select(*columns).write.mode("overwrite").parquet(f"{out}/outliers")
    return spark.read.parquet(f"{out}/outliers")


def vip_traits(spark: SparkSession, root: str) -> DataFrame:
    """How common each age band, gender, membership and favourite category is among VIPs and among all others."""
    t = Tables(spark, root)
    silver = stored_silver(spark, t)
    return marts.segment_traits(marts.enrich(silver, t.shoppers, t.products, t.stores), marts.rfm_segments(silver), "VIP")


def shopper_cleanse(spark: SparkSession, root: str) -> DataFrame:
    return marts.cleanse_shoppers(Tables(spark, root).shoppers).select("customer_id", "name", "age", "gender", "membership")


def row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every landed purchase row numbered 1..N in a fixed total order (NULLs first)."""
    raw = Tables(spark, root).purchases.select(*pur.PURCHASE_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in (
        "transaction_id", "source_file", "transaction_date", "customer_id", "product_id",
        "store_id", "quantity", "total_price", "channel",
    )]
    return number_rows(raw, order).select("row_id", *pur.PURCHASE_COLUMNS)
