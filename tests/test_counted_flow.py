import pytest
from pyspark.sql import functions as F

from tessera.streaming import flows


def test_counts_are_exact_after_many_batches_and_a_stop(spark, tmp_path):
    source, target, checkpoint = (f"{tmp_path}/{n}" for n in ("in", "out", "c"))
    rows = spark.range(450).selectExpr("concat('f', id % 150) as source_file", "if(id % 5 = 0, null, id) as n", "id")
    rows.repartition(150, "source_file").sortWithinPartitions("source_file").write.option("maxRecordsPerFile", 3).parquet(source)
    rules = [("has_n", F.col("n").isNotNull()), ("small", F.col("id") < 400)]
    calls = []

    def stop_once(batch):
        calls.append(1)
        if len(calls) == 70:
            raise RuntimeError("stopped in the middle")
        return batch

    run = lambda: flows.counted_flow(spark, source, rules, target, checkpoint, each=stop_once, files_per_batch=1)
    with pytest.raises(Exception, match="stopped in the middle"):
        run()
    run()
    run()
    assert len(calls) > 101
    kept = spark.read.parquet(f"{target}/rows")
    assert kept.count() == kept.select("id").distinct().count() == 320
    counts = spark.read.parquet(f"{target}/counts").groupBy("rule").sum("rows", "violations", "kept")
    assert {tuple(r) for r in counts.collect()} == {("has_n", 450, 90, 320), ("small", 450, 50, 320)}
