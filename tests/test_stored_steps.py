"""What the jobs leave behind: written tables, appended versions, and reruns that change nothing."""

import datetime as dt
from collections import Counter

from tessera.operators import history
from tessera.plans import churn, churn_sql, ledger, retail
from tessera.sources.tables import Tables
from tests.conftest import data_root
from tests.oracle import duck, rows_multiset


def bag(df):
    return Counter(map(str, df.collect()))


def test_restoring_a_time_twice_changes_nothing(spark, scratch_dir):
    root, path = data_root("odd"), scratch_dir + "/log"
    log = Tables(spark, root).ledger_changes
    log.write.parquet(path)
    when = ledger.first_delete_cutoff(log)
    ledger.ledger_restore_timestamp(spark, root, when, log_path=path).collect()
    stored = spark.read.parquet(path)
    assert bag(history.latest_state(stored)) == bag(history.state_at(log, when))
    assert bag(history.state_as_of(stored, 20)) == bag(history.state_as_of(log, 20))
    again = ledger.ledger_restore_timestamp(spark, root, when, log_path=path).collect()
    assert again and all((r.restored, r.changed, r.removed) == (0, 0, 0) and r.amount_before == r.amount_after for r in again)


def test_restoring_a_time_before_the_first_commit_empties_the_table(spark, scratch_dir):
    root, path = data_root("odd"), scratch_dir + "/log"
    Tables(spark, root).ledger_changes.write.parquet(path)
    rows = ledger.ledger_restore_timestamp(spark, root, dt.datetime(1990, 1, 1), log_path=path).collect()
    assert sum(r.removed for r in rows) > 0 and all(r.amount_after is None for r in rows)
    assert history.latest_state(spark.read.parquet(path)).count() == 0


def test_recovered_entries_are_live_again(spark, scratch_dir):
    root, path = data_root("sf0.01"), scratch_dir + "/log"
    Tables(spark, root).ledger_changes.write.parquet(path)
    lost = bag(ledger.ledger_restore_rows(spark, root, log_path=path))
    assert lost and not lost - bag(history.latest_state(spark.read.parquet(path)))
    assert ledger.ledger_restore_rows(spark, root, log_path=path).count() == 0


def test_rolled_back_tables_and_rerun(spark, scratch_dir):
    root, out = data_root("sf0.01"), scratch_dir + "/r"
    first = bag(retail.retail_load_rollback(spark, root, out=out))
    silver, gold = bag(spark.read.parquet(out + "/silver")), bag(spark.read.parquet(out + "/gold"))
    assert first and gold and not any("202506" in r.rsplit("source_file", 1)[1] for r in silver)
    assert bag(retail.retail_load_rollback(spark, root, out=out)) == first
    assert (silver, gold) == (bag(spark.read.parquet(out + "/silver")), bag(spark.read.parquet(out + "/gold")))


def test_quarantine_is_written_beside_the_clean_rows(spark, scratch_dir):
    root, out = data_root("odd"), scratch_dir + "/q"
    rows = retail.purchase_quarantine(spark, root, out).collect()
    assert spark.read.parquet(out + "/valid=true").count() == sum(r.valid for r in rows)
    bad = spark.read.parquet(out + "/valid=false")
    assert bad.count() == sum(not r.valid for r in rows) and bad.where("size(failed_rules) = 0").count() == 0


def test_named_subscriber_tables_are_replaced(spark, scratch_dir):
    for sf in ("sf0.01", "odd"):
        root = data_root(sf)
        got = churn.subscriber_table_tasks(spark, root, scratch_dir)
        columns, want = duck(root, churn_sql.SUBSCRIBER_TABLE_TASKS)
        assert sorted(columns) == sorted(got.columns)
        assert rows_multiset(got.select(*columns).collect(), columns) == rows_multiset(want, columns)
        assert bag(spark.table("customers_table")) == bag(got)
