"""Retail jobs against independent DuckDB SQL over the landed tables."""

import pytest

from tessera.plans import retail, retail_sql
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("purchases_silver_upsert", retail_sql.SILVER_PURCHASES),
    ("sales_enriched", retail_sql.SALES_ENRICHED),
    ("monthly_store_category_sales", retail_sql.MONTHLY_STORE_CATEGORY_SALES),
    ("segment_spending", retail_sql.SEGMENT_SPENDING),
    ("product_sales_reviews", retail_sql.PRODUCT_SALES_REVIEWS),
    ("rating_sales_quadrants", retail_sql.RATING_SALES_QUADRANTS),
    ("customer_summary", retail_sql.CUSTOMER_SUMMARY),
    ("store_monthly_summary", retail_sql.STORE_MONTHLY_SUMMARY),
    ("sales_ranking", retail_sql.SALES_RANKING),
    ("monthly_trend", retail_sql.MONTHLY_TREND),
    ("rfm_segments", retail_sql.RFM_SEGMENTS),
    ("customer_ltv", retail_sql.CUSTOMER_LTV),
    ("abc_classes", retail_sql.ABC_CLASSES),
    ("seasonality", retail_sql.SEASONALITY),
    ("inventory_cover", retail_sql.INVENTORY_COVER),
    ("product_margin", retail_sql.PRODUCT_MARGIN),
    ("purchase_rule_counts", retail_sql.PURCHASE_RULE_COUNTS),
    ("purchase_quarantine", retail_sql.PURCHASE_QUARANTINE),
    ("daily_quality_report", retail_sql.DAILY_QUALITY_REPORT),
    ("key_violations", retail_sql.KEY_VIOLATIONS),
    ("orphan_references", retail_sql.ORPHAN_REFERENCES),
    ("dedupe_reviews", retail_sql.DEDUPE_REVIEWS),
    ("purchase_outliers_iqr", retail_sql.PURCHASE_OUTLIERS_IQR),
    ("load_reconciliation", retail_sql.LOAD_RECONCILIATION),
    ("shopper_cleanse", retail_sql.SHOPPER_CLEANSE),
    ("row_ids", retail_sql.ROW_IDS),
    ("retail_load_rollback", retail_sql.RETAIL_LOAD_ROLLBACK),
    ("price_band_outliers", retail_sql.PRICE_BAND_OUTLIERS),
    ("vip_traits", retail_sql.VIP_TRAITS),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, sf):
    root = data_root(sf)
    assert_same(getattr(retail, name)(spark, root), root, sql)


def test_an_open_price_band(spark, scratch_dir):
    root = data_root("odd")
    rows = retail.price_band_outliers(spark, root, low=None, high=2.0, out=scratch_dir).collect()
    assert all(r.side == "above" and r.ratio > 2 for r in rows)
    accepted = spark.read.parquet(f"{scratch_dir}/accepted")
    silver = retail.purchases_silver_upsert(spark, root)
    assert accepted.columns == silver.columns and accepted.count() + len(rows) == silver.count()
