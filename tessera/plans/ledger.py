"""Sales-ledger jobs over its change log: as-of reads, history, totals, restores, expiry, row changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import history, stored
from tessera.session import work_dir
from tessera.sources.tables import Tables
from tessera.streaming import summaries

KEY = "entry_id"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).ledger_changes


def ledger_as_of_version(spark: SparkSession, root: str, version: int = 30) -> DataFrame:
    return history.state_as_of(_log(spark, root), version, KEY)


def ledger_as_of_timestamp(
    spark: SparkSession, root: str, at: dt.datetime | dt.timedelta = dt.datetime(2025, 3, 20), now: dt.datetime | None = None
) -> DataFrame:
    """The ledger at time ``at``; a ``timedelta`` reads that long before ``now``."""
    return history.state_at(_log(spark, root), at, KEY, now=now)


def ledger_change_history(spark: SparkSession, root: str) -> DataFrame:
    return history.change_history(_log(spark, root), KEY)


def ledger_version_totals(spark: SparkSession, root: str) -> DataFrame:
    return history.version_totals(_log(spark, root), KEY)


def ledger_summary_view(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Entries, total and largest amount per country and category, in a stored summary that takes in one version after another.

    With the ``path`` of an earlier run, only versions that came since are taken in.
    """
    log, path = _log(spark, root), path or work_dir(spark, "ledger-summary")
    groups = ["country", "category"]
    versions = sorted(r["version"] for r in log.select("version").distinct().collect())
    # An empty version 0 creates the table, so that a ledger without versions has an empty summary.
    for version in [0, *versions]:
        changes = log.where(F.col("version") == version)
        summaries.apply_version(changes, version, path, key=KEY, groups=groups, amount="amount")
    return summaries.read_summary(spark, path, groups, "amount")


def _latest_commit(log: DataFrame) -> dt.datetime:
    return log.agg(F.max("committed_at").alias("t")).first()["t"]


def _stored_log(spark: SparkSession, root: str, path: str | None) -> tuple[DataFrame, str]:
    """The change log stored at ``path``; without a path, a copy of the landed log, which jobs may append to."""
    if path is None:
        path = work_dir(spark, "ledger-log")
        _log(spark, root).write.parquet(path)
    return spark.read.parquet(path), path


def _append(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append the rows of a new version to the log at ``path`` and return them as stored."""
    version = history.latest_version(spark.read.parquet(path)) + 1
    history.append_version(rows, path)
    return spark.read.parquet(path).where(F.col("version") == version)


def ledger_restore_version(
    spark: SparkSession, root: str, to_version: int = 20, clock: dt.datetime | None = None, log_path: str | None = None
) -> DataFrame:
    """Append a RESTORE version to the log (committed an hour after the latest commit unless a clock is given); returns its rows."""
    log, path = _stored_log(spark, root, log_path)
    when = clock or (_latest_commit(log) + dt.timedelta(hours=1))
    return _append(spark, history.restore_rows(log, to_version, when, KEY), path)


def ledger_restore_timestamp(
    spark: SparkSession, root: str, at: dt.datetime | None = None, clock: dt.datetime | None = None, log_path: str | None = None
) -> DataFrame:
    """Append a RESTORE version that brings back the ledger of time ``at``; returns what that changed per category.

    ``at`` is by default the last commit before the first delete, or the latest commit when nothing was deleted.
    """
    log, path = _stored_log(spark, root, log_path)
    newest = _latest_commit(log)
    when = at or first_delete_cutoff(log) or newest
    old, latest = history.state_at(log, when, KEY), history.latest_state(log, KEY)
    rows = history.change_rows(log, old, clock or (newest + dt.timedelta(hours=1)), "RESTORE", KEY)
    history.append_version(rows, path)
    return history.restore_effect(old, latest, KEY)


def first_delete_cutoff(log: DataFrame) -> dt.datetime | None:
    """Commit time of the version just before the first DELETE version."""
    first = log.where(F.col("operation") == "DELETE").agg(F.min("version").alias("v")).first()["v"]
    if first is None:
        return None
    row = log.where(F.col("version") == first - 1).agg(F.min("committed_at").alias("t")).first()
    return row["t"]


def ledger_restore_rows(
    spark: SparkSession, root: str, category: str = "Books", at: dt.datetime | None = None, log_path: str | None = None
) -> DataFrame:
    """Append a version that brings back the entries of one category that were live at ``at`` and aren't now; returns them."""
    log, path = _stored_log(spark, root, log_path)
    newest = _latest_commit(log)
    when = at or first_delete_cutoff(log) or newest
    lost = history.recover_rows(log, when, F.col("category") == F.lit(category), KEY)
    rows = history.as_new_version(lost, log, newest + dt.timedelta(hours=1), "RESTORE")
    return _append(spark, rows, path).select(*lost.columns)


def ledger_expire_history(
    spark: SparkSession,
    root: str,
    now: dt.datetime | None = None,
    retain: dt.timedelta = dt.timedelta(hours=168),
    out: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Write the log without expired history, with its oldest readable version; a dry run only returns what would be purged."""
    log = _log(spark, root)
    kept, purged, oldest = history.expire(log, now or _latest_commit(log), retain, KEY)
    if dry_run:
        return purged
    path = out or work_dir(spark, "ledger-expired")
    history.write_expired(kept, oldest, path)
    return spark.read.parquet(path)


def ledger_delete_where(spark: SparkSession, root: str, country: str = "JP") -> DataFrame:
    return history.delete_where(history.latest_state(_log(spark, root), KEY), F.col("country") == F.lit(country))


def ledger_update_where(spark: SparkSession, root: str, country: str = "JP", factor: str = "1.1") -> DataFrame:
    state = history.latest_state(_log(spark, root), KEY)
    raised = F.round(F.col("amount") * F.lit(factor).cast("decimal(2,1)"), 2)
    return history.update_where(state, {"amount": raised}, F.col("country") == F.lit(country))


def insert_values(spark: SparkSession, root: str, version: int = 20) -> DataFrame:
    """Append the entries that came after ``version``, as text, to a stored table of the ledger as it stood then."""
    log, path = _log(spark, root), work_dir(spark, "ledger-insert")
    before, latest = history.state_as_of(log, version, KEY), history.latest_state(log, KEY)
    before.write.parquet(path)
    added = latest.join(before.select(KEY), KEY, "left_anti").select(*[F.col(c).cast("string") for c in before.columns])
    return stored.insert_values(added, path)


def merge_upsert(spark: SparkSession, root: str, version: int = 20) -> DataFrame:
    """Upsert the latest ledger into a stored table of the ledger as it stood after ``version``."""
    log, path = _log(spark, root), work_dir(spark, "ledger-merge")
    stored.save_keyed(history.state_as_of(log, version, KEY), path, [KEY])
    return stored.merge_upsert(history.latest_state(log, KEY), path, [KEY])
