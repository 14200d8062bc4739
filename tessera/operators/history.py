"""Versioned tables as queries over a change log.

The log has one row per (key, version) that changed: the key's full state after
that version, or its removal (``is_delete``).  Every question a table format's
history answers becomes a query over the log: the state as of a version or a
time, what each version did, restores, recoveries and expiry.  There is no
storage engine here: one writer appends rows, readers run queries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keyed import latest_per_key

LOG_META = ["version", "committed_at", "operation", "is_delete"]


def ntz(ts) -> Column:
    """A timestamp literal without time zone (naive datetimes are taken as written)."""
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    text = ts.isoformat(sep=" ") if isinstance(ts, dt.datetime) else str(ts)
    return F.lit(text).cast("timestamp_ntz")


class VersionExpired(Exception):
    """Raised when reading a version older than the oldest one kept after expiry."""


def payload_columns(log: DataFrame, key: str) -> list[str]:
    return [c for c in log.columns if c != key and c not in LOG_META]


def state_as_of(log: DataFrame, version: int, key: str = "entry_id", oldest_readable: int | None = None) -> DataFrame:
    """The table after ``version``: each key's newest row at or before it, unless that row is a delete."""
    if oldest_readable is not None and version < oldest_readable:
        raise VersionExpired(f"version {version} is older than the oldest readable version {oldest_readable}")
    cols = [key, *payload_columns(log, key)]
    upto = log.where(F.col("version") <= F.lit(version)).select(*cols, "version", "is_delete")
    newest = latest_per_key(upto, [key], [F.col("version")])
    return newest.where(~F.col("is_delete")).select(*cols)


def latest_version(log: DataFrame) -> int:
    row = log.agg(F.max("version").alias("v")).first()
    return 0 if row is None or row["v"] is None else int(row["v"])


def version_at(log: DataFrame, ts) -> int:
    """Largest version committed at or before ``ts`` (0, the empty table, when none)."""
    row = log.where(F.col("committed_at") <= ntz(ts)).agg(F.max("version").alias("v")).first()
    return 0 if row is None or row["v"] is None else int(row["v"])


def resolve_time(at, now: dt.datetime | None = None) -> dt.datetime:
    """An absolute time; a ``timedelta`` means that long before ``now`` (the current UTC time when not given).

    The relative time is resolved once, before any read, so every part of a
    query sees the same instant.
    """
    if isinstance(at, dt.timedelta):
        clock = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return clock - at
    return at


def state_at(log: DataFrame, ts, key: str = "entry_id", now: dt.datetime | None = None) -> DataFrame:
    """The table as it stood at time ``ts`` (absolute, or a ``timedelta`` before ``now``)."""
    return state_as_of(log, version_at(log, resolve_time(ts, now)), key)


def latest_state(log: DataFrame, key: str = "entry_id") -> DataFrame:
    return state_as_of(log, latest_version(log), key)


def change_history(log: DataFrame, key: str = "entry_id") -> DataFrame:
    """Per version: parent, commit time, operation, rows added / updated / deleted, append-only flag.

    Whether a key was live before a version is its previous log row (``lag``
    per key); a key has at most one row per version, so these windows stay small.
    """
    prev_delete = F.lag("is_delete").over(Window.partitionBy(key).orderBy("version"))
    marked = log.select(key, *LOG_META).withColumn("_was_live", F.coalesce(~prev_delete, F.lit(False)))
    per = marked.groupBy("version").agg(
        F.min("committed_at").alias("committed_at"),
        F.min("operation").alias("operation"),
        F.count_if(~F.col("is_delete") & ~F.col("_was_live")).alias("rows_added"),
        F.count_if(~F.col("is_delete") & F.col("_was_live")).alias("rows_updated"),
        F.count_if(F.col("is_delete")).alias("rows_deleted"),
    )
    return per.select(
        "version",
        (F.col("version") - 1).alias("parent"),
        "committed_at",
        "operation",
        "rows_added",
        "rows_updated",
        "rows_deleted",
        ((F.col("rows_updated") == 0) & (F.col("rows_deleted") == 0)).alias("append_only"),
    )


def version_totals(log: DataFrame, key: str = "entry_id", amount: str = "amount") -> DataFrame:
    """Live rows and total amount after every version 1..latest, without replaying each version.

    Each live log row holds from its version until the key's next log row.  It
    adds +1 / +amount at the start and the opposite at the end; running sums
    over the (small) version table give every state's totals in one pass.
    """
    nxt = F.lead("version").over(Window.partitionBy(key).orderBy("version"))
    spans = log.select(key, "version", "is_delete", amount).withColumn("_end", nxt).where(~F.col("is_delete"))
    has = F.col(amount).isNotNull().cast("long")
    amt = F.coalesce(F.col(amount), F.lit(0)).cast("decimal(20,2)")
    starts = spans.select(F.col("version").alias("v"), F.lit(1).cast("long").alias("d_rows"), has.alias("d_n"), amt.alias("d_amt"))
    ends = spans.where(F.col("_end").isNotNull()).select(
        F.col("_end").alias("v"), F.lit(-1).cast("long").alias("d_rows"), (-has).alias("d_n"), (-amt).cast("decimal(20,2)").alias("d_amt")
    )
    deltas = starts.unionByName(ends).groupBy("v").agg(
        F.sum("d_rows").alias("d_rows"), F.sum("d_n").alias("d_n"), F.sum("d_amt").alias("d_amt")
    )
    top = latest_version(log)
    spark = log.sparkSession
    spine = spark.range(1, top + 1).select(F.col("id").alias("v"))
    filled = spine.join(deltas, "v", "left").fillna(0, subset=["d_rows", "d_n"])
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = filled.select(
        F.col("v").alias("version"),
        F.sum("d_rows").over(w).alias("live_rows"),
        F.sum("d_n").over(w).alias("_n"),
        F.sum(F.coalesce(F.col("d_amt"), F.lit(0).cast("decimal(20,2)"))).over(w).alias("_amt"),
    )
    return run.select(
        "version", "live_rows", F.when(F.col("_n") > 0, F.col("_amt").cast("decimal(20,2)")).alias("total_amount")
    )


def _differs(a: Sequence[str], left: str, right: str) -> Column:
    same = F.lit(True)
    for c in a:
        same = same & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return ~same


def change_rows(log: DataFrame, target: DataFrame, committed_at, operation: str, key: str = "entry_id") -> DataFrame:
    """Change rows of a new version that turns the latest state into ``target``.

    Keys whose values differ (NULL equal to NULL) or that are new get their
    target row; keys absent from ``target`` get a delete row carrying their last
    state; unchanged keys get no row.  Appending the result to the log makes
    the new latest state equal ``target``.
    """
    cols = payload_columns(log, key)
    new_version = latest_version(log) + 1
    old = target.select(key, *cols).alias("o")
    cur = latest_state(log, key).alias("c")
    both = old.join(cur, F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")
    bring_back = both.where(F.col(f"o.{key}").isNotNull() & (F.col(f"c.{key}").isNull() | _differs(cols, "o", "c")))
    removed = both.where(F.col(f"o.{key}").isNull())
    restored = bring_back.select(F.col(f"o.{key}").alias(key), *[F.col(f"o.{c}").alias(c) for c in cols], F.lit(False).alias("is_delete"))
    dropped = removed.select(F.col(f"c.{key}").alias(key), *[F.col(f"c.{c}").alias(c) for c in cols], F.lit(True).alias("is_delete"))
    out = restored.unionByName(dropped)
    return out.select(
        key, *cols,
        F.lit(new_version).cast("bigint").alias("version"),
        ntz(committed_at).alias("committed_at"),
        F.lit(operation).alias("operation"),
        "is_delete",
    )


def restore_rows(log: DataFrame, to_version: int, committed_at, key: str = "entry_id") -> DataFrame:
    """Change rows of a new RESTORE version whose state equals State(to_version); history is kept."""
    return change_rows(log, state_as_of(log, to_version, key), committed_at, "RESTORE", key)


def restore_effect(old: DataFrame, latest: DataFrame, key: str = "entry_id", group: str = "category", amount: str = "amount") -> DataFrame:
    """Per ``group``, what replacing ``latest`` by ``old`` does: rows restored, changed and removed, and the total before and after.

    A row counts under the group that it has in its own state; restored and changed rows count under the old one.
    """
    both = old.alias("o").join(latest.alias("c"), F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")
    is_old, is_new = F.col(f"o.{key}").isNotNull(), F.col(f"c.{key}").isNotNull()
    changed = is_old & is_new & _differs([c for c in old.columns if c != key], "o", "c")
    none = F.lit(None).cast(old.schema[amount].dataType)

    def side(there: Column, name: str, restored: Column, changed: Column, removed: Column, before: Column, after: Column) -> Column:
        return F.when(there, F.struct(
            F.col(f"{name}.{group}").alias(group), restored.alias("restored"), changed.alias("changed"), removed.alias("removed"),
            before.alias("before"), after.alias("after"),
        ))

    no = F.lit(False)
    sides = F.array_compact(F.array(
        side(is_old, "o", ~is_new, changed, no, none, F.col(f"o.{amount}")),
        side(is_new, "c", no, no, ~is_old, F.col(f"c.{amount}"), none),
    ))
    return both.select(F.inline(sides)).groupBy(group).agg(
        *[F.count_if(c).alias(c) for c in ("restored", "changed", "removed")],
        F.sum("before").cast("decimal(20,2)").alias("amount_before"),
        F.sum("after").cast("decimal(20,2)").alias("amount_after"),
    )


def append_version(rows: DataFrame, log_path: str) -> None:
    """Append change rows of one new version to a stored change log (earlier versions stay readable)."""
    rows.write.mode("append").parquet(log_path)


def recover_rows(log: DataFrame, at, predicate: Column, key: str = "entry_id") -> DataFrame:
    """Rows of the state at time ``at`` matching ``predicate`` whose key is not live now."""
    old = state_at(log, at, key).where(F.coalesce(predicate, F.lit(False)))
    live = latest_state(log, key).select(key)
    return old.join(live, key, "left_anti")


def as_new_version(rows: DataFrame, log: DataFrame, committed_at, operation: str) -> DataFrame:
    """Turn state rows into change rows of the next version (for appending to the log)."""
    return rows.select(
        *rows.columns,
        F.lit(latest_version(log) + 1).cast("bigint").alias("version"),
        ntz(committed_at).alias("committed_at"),
        F.lit(operation).alias("operation"),
        F.lit(False).alias("is_delete"),
    )


def expire(log: DataFrame, now: dt.datetime, retain: dt.timedelta, key: str = "entry_id") -> tuple[DataFrame, DataFrame, int]:
    """(kept, purged, oldest_readable_version) after expiring history older than ``now - retain``.

    Kept: rows committed after the horizon, plus each key's newest row at or
    before it unless that row is a delete.  Every version from the oldest
    readable one on reads the same from the kept rows as from the full log.
    """
    horizon = now - retain
    old = F.col("committed_at") <= ntz(horizon)
    newest_old = F.max(F.when(old, F.col("version"))).over(Window.partitionBy(key))
    marked = log.withColumn("_newest_old", newest_old)
    keep = (~old) | ((F.col("version") == F.col("_newest_old")) & ~F.col("is_delete"))
    kept = marked.where(keep).drop("_newest_old")
    purged = marked.where(~keep).drop("_newest_old")
    oldest = version_at(log, horizon)
    return kept, purged, oldest


def write_expired(kept: DataFrame, oldest_readable: int, target: str) -> None:
    """Write the kept rows to a new location with the oldest readable version beside them.

    The version is stored in a hidden ``_oldest_version`` folder, which Spark's
    readers of ``target`` skip.
    """
    spark = kept.sparkSession
    kept.write.mode("errorifexists").parquet(target)
    spark.createDataFrame([(oldest_readable,)], "oldest_readable bigint").write.mode("errorifexists").parquet(f"{target}/_oldest_version")


def read_expired_as_of(spark, target: str, version: int, key: str = "entry_id") -> DataFrame:
    """State after ``version`` from an expired log; versions before the oldest readable one raise."""
    oldest = spark.read.parquet(f"{target}/_oldest_version").first()["oldest_readable"]
    return state_as_of(spark.read.parquet(target), version, key, oldest_readable=oldest)


def delete_where(state: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false or NULL stay."""
    return state.where(~F.coalesce(predicate, F.lit(False)))


def update_where(state: DataFrame, assignments: dict[str, Column], predicate: Column) -> DataFrame:
    """Apply ``assignments`` where the predicate holds; right-hand sides see old values; types are kept."""
    hit = F.coalesce(predicate, F.lit(False))
    types = dict(state.dtypes)
    return state.select(
        *[
            F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in state.columns
        ]
    )
