"""Physical plans: filters reach the scan, aggregates combine map-side, fact rows never meet in one partition."""

from tessera.plans import ledger, retail
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_filter_is_pushed_to_the_scan(spark):
    plan = _plan(ledger.ledger_as_of_version(spark, data_root("sf0.01"), 30))
    assert "PushedFilters: [IsNotNull(version), LessThanOrEqual(version,30)]" in plan


def test_gold_reads_only_needed_columns_and_combines_map_side(spark):
    plan = _plan(retail.monthly_store_category_sales(spark, data_root("sf0.01")))
    assert "partial_sum" in plan
    assert "ReadSchema: struct<product_id:bigint,category:string>" in plan
    assert "partial_max" in plan


def test_row_numbers_gather_only_per_partition_counts(spark):
    lines = _plan(retail.row_ids(spark, data_root("sf0.01"))).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "keys=[_pid" in lines[i + 1]
