"""Layout rewrites keep the rows and produce the promised file layout."""

import glob
import os
from collections import Counter

import pyarrow.parquet as pq

from tessera.operators.purchases import silver_purchases
from tessera.plans import layout
from tessera.sources.tables import Tables
from tests.conftest import data_root


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _files(path):
    return sorted(f for f in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def test_cluster_rows_ranges_barely_overlap(spark, scratch_dir):
    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "clustered")
    df = layout.cluster_rows(spark, root, out)
    assert _bag(df) == _bag(silver_purchases(Tables(spark, root).purchases))
    ranges = []
    for f in _files(out):
        t = pq.read_table(f, columns=["store_id", "transaction_date"]).to_pylist()
        if t:
            keys = [(r["store_id"], r["transaction_date"]) for r in t]
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_zorder_limits_files_per_value(spark, scratch_dir):
    from tessera.operators import layout as ops

    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "z")
    silver = silver_purchases(Tables(spark, root).purchases)
    ops.write_zordered(silver, ["customer_id", "product_id"], out, files=64)
    assert _bag(spark.read.parquet(out).select(*silver.columns)) == _bag(silver)
    files = [pq.read_table(f, columns=["customer_id", "product_id"]).to_pylist() for f in _files(out)]
    files = [f for f in files if f]
    for col in ("customer_id", "product_id"):
        spans = [(min(r[col] for r in f), max(r[col] for r in f)) for f in files]
        values = sorted(r[col] for f in files for r in f)
        probe = values[len(values) * 3 // 4]
        hits = sum(1 for lo, hi in spans if lo <= probe <= hi)
        # A filter on one value of either column skips most files.
        assert hits <= len(spans) // 2, (col, hits, len(spans))


def test_zorder_plan_keeps_rows(spark, scratch_dir):
    root = data_root("odd")
    df = layout.zorder_rows(spark, root, os.path.join(scratch_dir, "z2"))
    assert _bag(df) == _bag(silver_purchases(Tables(spark, root).purchases))


def test_compaction_file_counts(spark, scratch_dir):
    root = data_root("odd")
    out = os.path.join(scratch_dir, "by-date")
    df = layout.compact_partitions(spark, root, out, rows_per_file=7)
    silver = silver_purchases(Tables(spark, root).purchases)
    assert _bag(df) == _bag(silver)
    per_date = Counter(r["transaction_date"].isoformat() for r in silver.select("transaction_date").collect())
    for day, n in per_date.items():
        files = _files(os.path.join(out, f"transaction_date={day}"))
        sizes = [pq.ParquetFile(f).metadata.num_rows for f in files]
        assert len(files) == -(-n // 7), (day, n, sizes)
        assert max(sizes) <= 7
