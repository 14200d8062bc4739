"""Retail marts: the silver enriched table and the gold aggregates built on it.

Every measure is aggregated before any join that could multiply it, revenue is
always the amount paid (``total_price``), and global orderings (ranks,
cumulative shares, percentiles) avoid single-partition windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cleanse import canonical_gender, month_text, plausible_age, safe_ratio, trim_space
from tessera.operators.ordering import exact_percentiles, running_sum
from tessera.session import checkpoint_root


def cleanse_shoppers(shoppers: DataFrame) -> DataFrame:
    """Trimmed names, plausible ages, canonical gender; membership ``None`` stays a level."""
    return shoppers.select(
        "customer_id",
        trim_space("name").alias("name"),
        plausible_age("age").alias("age"),
        canonical_gender("gender").alias("gender"),
        trim_space("membership").alias("membership"),
    )


def enrich(silver: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per silver transaction with shopper, product and store attributes (left joins)."""
    people = cleanse_shoppers(shoppers).select("customer_id", "age", "gender", "membership")
    goods = products.select("product_id", "product_name", "category", "price")
    shops = stores.select("store_id", trim_space("store_name").alias("store_name"), "location")
    joined = silver.join(people, "customer_id", "left").join(goods, "product_id", "left").join(shops, "store_id", "left")
    return joined.select(
        "transaction_id", "transaction_date", "customer_id", "age", "gender", "membership",
        "product_id", "product_name", "category", "price",
        "store_id", "store_name", "location", "quantity", "total_price", "channel",
    )


def monthly_store_category_sales(sales: DataFrame) -> DataFrame:
    """Revenue, units and average unit price per store, category and month (needs store_id, category)."""
    out = sales.groupBy("store_id", "category", month_text("transaction_date").alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    return out.withColumn("avg_unit_price", safe_ratio(F.col("revenue"), F.col("units")))


def segment_spending(sales: DataFrame) -> DataFrame:
    """Average spend per transaction and transactions by age decade, gender and membership."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    out = sales.groupBy(band.alias("age_band"), "gender", "membership").agg(
        F.sum("total_price").alias("_spend"), F.count(F.lit(1)).alias("transactions")
    )
    return out.select("age_band", "gender", "membership", safe_ratio(F.col("_spend"), F.col("transactions")).alias("avg_spend"), "transactions")


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per product: mean rating and count over distinct reviews with a rating of 1 to 5."""
    once = reviews.select("review_id", "product_id", "rating").dropDuplicates(["review_id"])
    rated = once.where(F.col("rating").between(1, 5))
    return rated.groupBy("product_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count")
    )


def product_sales_reviews(silver: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per sold product: revenue, units, average rating and review count; each side aggregated first."""
    sales = silver.groupBy("product_id").agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    out = sales.join(review_stats(reviews), "product_id", "left")
    return out.select(
        "product_id", "revenue", "units", "avg_rating",
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
    )


def pearson(df: DataFrame, x: str, y: str) -> float | None:
    """Pearson correlation of two columns over rows where both are present; None for zero variance."""
    row = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.try_divide(
            F.covar_samp(F.col(x).cast("double"), F.col(y).cast("double")),
            F.stddev_samp(F.col(x).cast("double")) * F.stddev_samp(F.col(y).cast("double")),
        ).alias("r")
    ).first()
    return None if row is None else row["r"]


def rating_sales_quadrants(psr: DataFrame) -> DataFrame:
    """Four quadrants of rated products split at the median revenue and median rating."""
    checkpoint_root(psr.sparkSession)
    rated = psr.where(F.col("avg_rating").isNotNull()).select(
        "product_id", "revenue", "avg_rating", F.col("revenue").cast("double").alias("_rev")
    ).checkpoint(eager=True)
    (med_rev,), _ = exact_percentiles(rated, "_rev", [0.5], tiebreak=[F.col("product_id")])
    (med_rating,), _ = exact_percentiles(rated, "avg_rating", [0.5], tiebreak=[F.col("product_id")])
    r = pearson(rated, "avg_rating", "_rev")
    high_rating = F.col("avg_rating") >= F.lit(med_rating)
    high_sales = F.col("_rev") >= F.lit(med_rev)
    quadrant = F.concat(
        F.when(high_rating, "high_rating_").otherwise("low_rating_"),
        F.when(high_sales, "high_sales").otherwise("low_sales"),
    )
    out = rated.groupBy(quadrant.alias("quadrant")).agg(
        F.count(F.lit(1)).alias("products"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    return out.withColumn("correlation", F.lit(r).cast("double"))


def customer_summary(silver: DataFrame) -> DataFrame:
    out = silver.groupBy("customer_id").agg(
        F.sum("total_price").alias("total_spend"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return out.select("customer_id", "total_spend", safe_ratio(F.col("total_spend"), F.col("_units")).alias("avg_unit_price"), "purchases")


def store_monthly_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("store_id", month_text("transaction_date").alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )


def top_k_with_ties(agg: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose competition rank by ``measure`` (descending) is at most k, with ``rank``.

    The k-th largest value comes from a distributed top-k; only the rows at or
    above it are ranked, so no window ever holds the whole dimension.
    """
    top = agg.orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure).alias("t")).first()
    if top is None or top["t"] is None:
        return agg.limit(0).withColumn("rank", F.lit(None).cast("int"))
    kept = agg.where(F.col(measure) >= F.lit(top["t"]))
    w = Window.orderBy(F.col(measure).desc())
    return kept.withColumn("rank", F.rank().over(w).cast("int"))


def sales_ranking(sales: DataFrame, k: int = 10) -> DataFrame:
    """Top k stores, locations and products by revenue, with share of total revenue.

    One pass: each sale is exploded into its three (dimension, member) pairs
    and aggregated with map-side combining; the per-member totals are small
    and are materialised once for the three top-k selections.
    """
    checkpoint_root(sales.sparkSession)
    pairs = F.explode(F.array(
        F.struct(F.lit("store").alias("dimension"), F.col("store_id").cast("string").alias("member")),
        F.struct(F.lit("location").alias("dimension"), F.col("location").alias("member")),
        F.struct(F.lit("product").alias("dimension"), F.col("product_id").cast("string").alias("member")),
    ))
    per_member = (
        sales.select(pairs.alias("_d"), "total_price")
        .groupBy(F.col("_d.dimension").alias("dimension"), F.col("_d.member").alias("member"))
        .agg(F.sum("total_price").alias("revenue"))
        .checkpoint(eager=True)
    )
    total = per_member.where(F.col("dimension") == "store").agg(F.sum("revenue").alias("t")).first()["t"]
    out = None
    for dimension in ("store", "location", "product"):
        ranked = top_k_with_ties(per_member.where(F.col("dimension") == dimension), "revenue", k)
        out = ranked if out is None else out.unionByName(ranked)
    share = F.try_divide(F.col("revenue").cast("double"), F.lit(float(total) if total is not None else None).cast("double"))
    return out.select("dimension", "member", "revenue", "rank").withColumn("share", share)


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Monthly revenue on a gap-free month spine with change from the previous month."""
    per_month = silver.groupBy(F.trunc("transaction_date", "month").alias("_m")).agg(
        F.sum("total_price").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    bounds = per_month.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).first()
    spark = silver.sparkSession
    if bounds is None or bounds["lo"] is None:
        schema = "month string, revenue decimal(28,2), transactions bigint, change decimal(29,2), change_pct double"
        return spark.createDataFrame([], schema)
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("interval 1 month"))).alias("_m")
    )
    filled = spine.join(per_month, "_m", "left").select(
        "_m",
        F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transactions"),
    )
    w = Window.orderBy("_m")
    prev = F.lag("revenue").over(w)
    return filled.select(
        month_text("_m").alias("month"),
        "revenue",
        "transactions",
        (F.col("revenue") - prev).cast("decimal(29,2)").alias("change"),
        F.try_divide((F.col("revenue") - prev).cast("double"), F.nullif(prev, F.lit(0)).cast("double")).alias("change_pct"),
    )


def _score_above(value: str, cuts: Sequence[float]):
    n = F.lit(0)
    for c in cuts:
        n = n + F.when(F.col(value).cast("double") > F.lit(c), 1).otherwise(0)
    return n


def rfm_segments(silver: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer; 5-5-5 is VIP."""
    latest = silver.agg(F.max("transaction_date").alias("d")).first()["d"]
    per = silver.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_price").alias("monetary"),
    )
    per = per.withColumn("recency_days", F.datediff(F.date_add(F.lit(latest), 1), F.col("_last")).cast("int"))
    per = per.withColumn("_m", F.col("monetary").cast("double")).checkpoint(eager=True)
    probs = [0.2, 0.4, 0.6, 0.8]
    rcuts, _ = exact_percentiles(per, "recency_days", probs, tiebreak=[F.col("customer_id")])
    fcuts, _ = exact_percentiles(per, "frequency", probs, tiebreak=[F.col("customer_id")])
    mcuts, _ = exact_percentiles(per, "_m", probs, tiebreak=[F.col("customer_id")])
    scored = per.select(
        "customer_id", "recency_days", "frequency", "monetary",
        (F.lit(5) - _score_above("recency_days", rcuts)).cast("int").alias("r_score"),
        (F.lit(1) + _score_above("frequency", fcuts)).cast("int").alias("f_score"),
        (F.lit(1) + _score_above("_m", mcuts)).cast("int").alias("m_score"),
    )
    vip = (F.col("r_score") == 5) & (F.col("f_score") == 5) & (F.col("m_score") == 5)
    return scored.withColumn(
        "segment", F.when(vip, "VIP").otherwise(F.concat_ws("-", "r_score", "f_score", "m_score"))
    )


def segment_traits(sales: DataFrame, segments: DataFrame, segment: str) -> DataFrame:
    """Customers per trait and value, inside ``segment`` and outside it, with their shares and the lift between them.

    ``sales`` are enriched sales, ``segments`` has ``customer_id`` and ``segment``.  Missing values are a value of their own.
    """
    spent = sales.groupBy("customer_id", "category").agg(F.sum("total_price").alias("spent"), *[F.max(c).alias(c) for c in ("age", "gender", "membership")])
    # The most spent comes first, then the smaller name.
    best = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("spent")).alias("less"), "category")))["category"]
    people = spent.groupBy("customer_id").agg(best.alias("top_category"), *[F.max(c).alias(c) for c in ("age", "gender", "membership")])
    values = {"age_band": (F.floor(F.col("age") / 10) * 10).cast("string"), "gender": F.col("gender"), "membership": F.col("membership"), "top_category": F.col("top_category")}
    member = (F.col("segment") == segment).alias("member")
    traits = F.explode(F.array(*[F.struct(F.lit(k).alias("trait"), v.alias("value")) for k, v in values.items()])).alias("t")
    listed = segments.select("customer_id", member).join(people, "customer_id", "left").select("member", traits)
    counts = listed.groupBy("t.trait", "t.value").agg(F.count_if("member").alias("vip_customers"), F.count_if(~F.col("member")).alias("other_customers"))
    inside, outside = segments.agg(F.count_if(F.col("segment") == segment), F.count_if(F.col("segment") != segment)).first()
    shares = counts.withColumns({
        "vip_share": F.try_divide(F.col("vip_customers").cast("double"), F.lit(float(inside))),
        "other_share": F.try_divide(F.col("other_customers").cast("double"), F.lit(float(outside))),
    })
    return shares.withColumn("lift", F.try_divide("vip_share", "other_share"))


def customer_ltv(silver: DataFrame, horizon_months: int = 12) -> DataFrame:
    per = silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_price").alias("_spend"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    )
    months = (
        (F.year("_last") - F.year("_first")) * 12 + F.month("_last") - F.month("_first") + 1
    ).cast("int")
    per = per.withColumn("active_months", F.greatest(months, F.lit(1)))
    avg_purchase = safe_ratio(F.col("_spend"), F.col("transactions"))
    per_month = safe_ratio(F.col("transactions"), F.col("active_months"))
    return per.select(
        "customer_id", "transactions", "active_months",
        avg_purchase.alias("avg_purchase"),
        per_month.alias("purchases_per_month"),
        (avg_purchase * per_month * F.lit(float(horizon_months))).alias("ltv_12m"),
    )


def abc_classes(silver: DataFrame, cuts: tuple[float, float] = (0.7, 0.9)) -> DataFrame:
    """A/B/C by the share of revenue of all products ranked before each product."""
    per = silver.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))
    total = per.agg(F.sum("revenue").alias("t")).first()["t"]
    ranked = running_sum(per, [F.col("revenue").desc(), F.col("product_id").asc()], "revenue", out_col="_cum")
    t = F.lit(float(total) if total else None).cast("double")
    cum = F.try_divide(F.col("_cum").cast("double"), t)
    before = F.try_divide((F.col("_cum") - F.col("revenue")).cast("double"), t)
    cls = F.when(before < cuts[0], "A").when(before < cuts[1], "B").otherwise("C")
    return ranked.select("product_id", "revenue", cum.alias("cum_share"), cls.alias("class"))


def seasonality(silver: DataFrame) -> DataFrame:
    """Revenue by ISO weekday (1 = Monday) and month of year, indexed to the bucket mean."""
    spark = silver.sparkSession
    weekday = ((F.dayofweek("transaction_date") + 5) % 7 + 1).cast("int")
    parts = []
    for unit, bucket, n in (("weekday", weekday, 7), ("month", F.month("transaction_date"), 12)):
        agg = silver.groupBy(bucket.alias("bucket")).agg(F.sum("total_price").alias("_rev"))
        spine = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bucket"))
        filled = spine.join(agg, "bucket", "left").select(
            F.lit(unit).alias("unit"), "bucket", F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(28,2)")).alias("revenue")
        )
        parts.append(filled)
    both = parts[0].unionByName(parts[1])
    # The mean is taken from the exact decimal total, so the index does not depend on summation order.
    by_unit = Window.partitionBy("unit")
    mean = F.sum("revenue").over(by_unit).cast("double") / F.count(F.lit(1)).over(by_unit).cast("double")
    return both.withColumn("index", F.try_divide(F.col("revenue").cast("double"), mean))


def inventory_cover(stock_levels: DataFrame, silver: DataFrame, days: int = 30, reorder_below: float = 7.0) -> DataFrame:
    """Days of stock cover from summed inventory and the last ``days`` days of silver sales."""
    stock = stock_levels.groupBy("store_id", "product_id").agg(F.sum("stock").cast("bigint").alias("stock"))
    latest = silver.agg(F.max("transaction_date").alias("d")).first()["d"]
    if latest is None:
        recent = silver.limit(0)
    else:
        recent = silver.where(F.col("transaction_date") > F.date_sub(F.lit(latest), days))
    sold = recent.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_units"))
    out = stock.join(sold, ["store_id", "product_id"], "left")
    daily = F.coalesce(F.col("_units"), F.lit(0)).cast("double") / F.lit(float(days))
    out = out.withColumn("daily_units", daily)
    cover = F.when(F.col("daily_units") != 0, F.col("stock").cast("double") / F.col("daily_units"))
    out = out.withColumn("days_of_cover", cover)
    return out.select(
        "store_id", "product_id", "stock", "daily_units", "days_of_cover",
        F.coalesce(F.col("days_of_cover") < reorder_below, F.lit(False)).alias("reorder"),
    )


def product_margin(silver: DataFrame, costs: DataFrame) -> DataFrame:
    """Per product: revenue, cost of goods, profit, profit rate and share of total profit.

    ``costs`` has ``product_id`` and ``unit_cost``; products without a cost get
    NULL cost and profit, so they never look like pure profit.
    """
    sales = silver.groupBy("product_id").agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    unit = costs.select("product_id", F.col("unit_cost").cast("decimal(18,2)").alias("unit_cost"))
    out = sales.join(unit, "product_id", "left")
    out = out.withColumn("cost", (F.col("unit_cost") * F.col("units")).cast("decimal(28,2)"))
    out = out.withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(28,2)"))
    total_profit = out.agg(F.sum("profit").alias("t")).first()["t"]
    return out.select(
        "product_id", "units", "revenue", "cost", "profit",
        safe_ratio(F.col("profit"), F.col("revenue")).alias("profit_rate"),
        F.try_divide(F.col("profit").cast("double"), F.lit(float(total_profit) if total_profit else None).cast("double")).alias("contribution"),
    )
