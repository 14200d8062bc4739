import pytest

from tessera.operators.purchases import PURCHASE_COLUMNS
from tessera.sources.tables import Tables
from tessera.streaming import bucketed, medallion
from tests.conftest import data_root


def test_another_bucket_count_is_refused(spark, scratch_dir):
    batch = Tables(spark, data_root("sf0.001")).purchases.select(*PURCHASE_COLUMNS)
    paths = medallion.MedallionPaths(scratch_dir)
    assert medallion.upsert_silver(spark, batch, paths, 8)
    rows = bucketed.read_current(spark, paths.silver).count()
    with pytest.raises(bucketed.BucketCountChanged):
        medallion.upsert_silver(spark, batch, paths, 4)
    assert medallion.upsert_silver(spark, batch, paths, 8)
    assert bucketed.read_current(spark, paths.silver).count() == rows
