"""Laws the jobs promise: restores, expiry, dimensions, quarantine and ranking properties."""

import datetime as dt
from collections import Counter

import pytest

from tessera.operators import history, quality
from tessera.plans import ledger, retail
from tessera.sources.tables import Tables
from tests.conftest import data_root


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_restore_makes_old_state_current(spark, scratch_dir):
    root = data_root("odd")
    log = Tables(spark, root).ledger_changes
    rows = ledger.ledger_restore_version(spark, root, to_version=20)
    path = scratch_dir + "/log"
    log.write.parquet(path)
    history.append_version(rows, path)
    stored = spark.read.parquet(path)
    new_version = history.latest_version(stored)
    assert _bag(history.state_as_of(stored, new_version)) == _bag(history.state_as_of(log, 20))
    assert _bag(history.state_as_of(stored, 20)) == _bag(history.state_as_of(log, 20))


def test_delete_and_update_as_new_versions(spark):
    root = data_root("odd")
    log = Tables(spark, root).ledger_changes
    for target in (ledger.ledger_delete_where(spark, root), ledger.ledger_update_where(spark, root)):
        rows = history.change_rows(log, target, dt.datetime(2030, 1, 1), "WRITE")
        both = log.unionByName(rows)
        assert _bag(history.latest_state(both)) == _bag(target)


def test_expiry_keeps_reads_after_horizon(spark, scratch_dir):
    root = data_root("odd")
    log = Tables(spark, root).ledger_changes
    now = log.agg({"committed_at": "max"}).first()[0]
    kept, purged, oldest = history.expire(log, now, dt.timedelta(hours=168))
    assert kept.count() + purged.count() == log.count()
    target = scratch_dir + "/expired"
    history.write_expired(kept, oldest, target)
    for v in range(oldest, history.latest_version(log) + 1, 3):
        assert _bag(history.read_expired_as_of(spark, target, v)) == _bag(history.state_as_of(log, v))
    if oldest > 1:
        with pytest.raises(history.VersionExpired):
            history.read_expired_as_of(spark, target, oldest - 1)


def test_update_keeps_type_and_rounds_half_up(spark):
    state = spark.createDataFrame(
        [(1, "10.05", "JP"), (2, "10.05", "US"), (3, None, "JP"), (4, "1.00", None)],
        "entry_id long, amount string, country string",
    ).selectExpr("entry_id", "cast(amount as decimal(10,2)) as amount", "country")
    from pyspark.sql import functions as F

    out = history.update_where(state, {"amount": F.round(F.col("amount") * F.lit("1.1").cast("decimal(2,1)"), 2)}, F.col("country") == "JP")
    got = {r["entry_id"]: r["amount"] for r in out.collect()}
    assert dict(out.dtypes)["amount"] == "decimal(10,2)"
    assert str(got[1]) == "11.06" and str(got[2]) == "10.05" and got[3] is None and str(got[4]) == "1.00"


# Made-up change events covering the CDC rules: late events, NULL overwrites, deletes and replays.
FEED = [
    ("a", "01-01-2025 00:00:01", "APPEND", "a1", "f1"),
    ("a", "01-01-2025 00:00:05", "UPDATE", None, "f1"),
    ("b", "01-01-2025 00:00:01", "APPEND", "b1", "f1"),
    ("b", "01-01-2025 00:00:04", "DELETE", None, "f1"),
    ("c", "01-01-2025 00:00:02", "DELETE", None, "f1"),
    ("a", "01-01-2025 00:00:03", "UPDATE", "a3", "f2"),
    ("b", "01-01-2025 00:00:02", "UPDATE", "b2", "f2"),
    ("c", "01-01-2025 00:00:06", "UPDATE", "c6", "f2"),
    ("a", "01-01-2025 00:00:01", "APPEND", "a1", "f2"),
    (None, "01-01-2025 00:00:07", "APPEND", "x", "f2"),
    ("d", "01-01-2025 00:00:07", None, "y", "f2"),
]


def test_quarantine_partitions_input(spark):
    root = data_root("odd")
    q = retail.purchase_quarantine(spark, root)
    good = q.where("valid").drop("failed_rules", "valid")
    bad = q.where("not valid").drop("failed_rules", "valid")
    assert _bag(good) + _bag(bad) == _bag(Tables(spark, root).purchases)
    assert q.where("valid and size(failed_rules) > 0").count() == 0


def test_row_ids_are_a_permutation(spark):
    ids = [r["row_id"] for r in retail.row_ids(spark, data_root("odd")).select("row_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_relative_time_resolves_once(spark):
    root = data_root("odd")
    now = dt.datetime(2025, 3, 21)
    rel = ledger.ledger_as_of_timestamp(spark, root, at=dt.timedelta(days=1), now=now)
    absolute = ledger.ledger_as_of_timestamp(spark, root, at=dt.datetime(2025, 3, 20))
    assert _bag(rel) == _bag(absolute)
