"""Reference SQL (DuckDB dialect) for the ledger jobs, with their default parameters."""


def state_sql(version_expr: str) -> str:
    return f"""
SELECT entry_id, amount, country, category, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY version DESC) AS r
  FROM ledger_changes WHERE version <= ({version_expr}))
WHERE r = 1 AND NOT is_delete
"""


LEDGER_AS_OF_VERSION = state_sql("30")

_EARLIER, _LATEST = state_sql("20"), state_sql("SELECT max(version) FROM ledger_changes")

INSERT_VALUES = f"""
SELECT * FROM ({_EARLIER}) UNION ALL
SELECT * FROM ({_LATEST}) WHERE entry_id NOT IN (SELECT entry_id FROM ({_EARLIER}))
"""

MERGE_UPSERT = f"""
SELECT * FROM ({_LATEST}) UNION ALL
SELECT * FROM ({_EARLIER}) WHERE entry_id NOT IN (SELECT entry_id FROM ({_LATEST}))
"""

LEDGER_AS_OF_TIMESTAMP = state_sql(
    "SELECT coalesce(max(version), 0) FROM ledger_changes WHERE committed_at <= TIMESTAMP '2025-03-20 00:00:00'"
)

LEDGER_CHANGE_HISTORY = """
WITH m AS (SELECT *, lag(is_delete) OVER (PARTITION BY entry_id ORDER BY version) AS prev_del FROM ledger_changes)
SELECT version, version - 1 AS parent, min(committed_at) AS committed_at, min(operation) AS operation,
       count(*) FILTER (WHERE NOT is_delete AND NOT coalesce(NOT prev_del, false)) AS rows_added,
       count(*) FILTER (WHERE NOT is_delete AND coalesce(NOT prev_del, false)) AS rows_updated,
       count(*) FILTER (WHERE is_delete) AS rows_deleted,
       count(*) FILTER (WHERE is_delete OR (NOT is_delete AND coalesce(NOT prev_del, false))) = 0 AS append_only
FROM m GROUP BY version
"""

LEDGER_VERSION_TOTALS = """
WITH v AS (SELECT unnest(range(1, (SELECT max(version) FROM ledger_changes) + 1)) AS version),
     s AS (SELECT v.version, c.entry_id, c.amount, c.is_delete,
                  row_number() OVER (PARTITION BY v.version, c.entry_id ORDER BY c.version DESC) AS r
           FROM v JOIN ledger_changes c ON c.version <= v.version)
SELECT v.version, count(s.entry_id) AS live_rows, CAST(sum(s.amount) AS DECIMAL(20,2)) AS total_amount
FROM v LEFT JOIN s ON v.version = s.version AND s.r = 1 AND NOT s.is_delete
GROUP BY v.version
"""

_LATEST = state_sql("SELECT max(version) FROM ledger_changes")

LEDGER_RESTORE_VERSION = f"""
WITH o AS ({state_sql('20')}), c AS ({_LATEST}),
     meta AS (SELECT max(version) + 1 AS nv, max(committed_at) + INTERVAL 1 HOUR AS ct FROM ledger_changes)
SELECT o.entry_id, o.amount, o.country, o.category, o.ts, meta.nv AS version, meta.ct AS committed_at,
       'RESTORE' AS operation, false AS is_delete
FROM o LEFT JOIN c ON o.entry_id = c.entry_id, meta
WHERE c.entry_id IS NULL OR o.amount IS DISTINCT FROM c.amount OR o.country IS DISTINCT FROM c.country
   OR o.category IS DISTINCT FROM c.category OR o.ts IS DISTINCT FROM c.ts
UNION ALL
SELECT c.entry_id, c.amount, c.country, c.category, c.ts, meta.nv, meta.ct, 'RESTORE', true
FROM c LEFT JOIN o ON o.entry_id = c.entry_id, meta
WHERE o.entry_id IS NULL
"""

LEDGER_RESTORE_ROWS = f"""
WITH cutoff AS (
  SELECT min(committed_at) AS t FROM ledger_changes
  WHERE version = (SELECT min(version) FROM ledger_changes WHERE operation = 'DELETE') - 1),
old AS ({state_sql("SELECT coalesce(max(version), 0) FROM ledger_changes WHERE committed_at <= (SELECT t FROM cutoff)")}),
cur AS ({_LATEST})
SELECT * FROM old WHERE category = 'Books' AND entry_id NOT IN (SELECT entry_id FROM cur)
"""

LEDGER_EXPIRE_HISTORY = """
WITH h AS (SELECT max(committed_at) - INTERVAL 168 HOUR AS horizon FROM ledger_changes),
     m AS (SELECT l.*, h.horizon,
                  max(CASE WHEN l.committed_at <= h.horizon THEN l.version END) OVER (PARTITION BY entry_id) AS newest_old
           FROM ledger_changes l, h)
SELECT entry_id, amount, country, category, ts, version, committed_at, operation, is_delete
FROM m WHERE committed_at > horizon OR (version = newest_old AND NOT is_delete)
"""

LEDGER_DELETE_WHERE = f"SELECT * FROM ({_LATEST}) WHERE NOT coalesce(country = 'JP', false)"

LEDGER_UPDATE_WHERE = f"""
SELECT entry_id,
       CASE WHEN coalesce(country = 'JP', false) THEN CAST(round(amount * CAST(1.1 AS DECIMAL(2,1)), 2) AS DECIMAL(10,2)) ELSE amount END AS amount,
       country, category, ts
FROM ({_LATEST})
"""

LEDGER_RESTORE_TIMESTAMP = f"""
WITH cutoff AS (
  SELECT min(committed_at) AS t FROM ledger_changes
  WHERE version = (SELECT min(version) FROM ledger_changes WHERE operation = 'DELETE') - 1),
old AS ({state_sql("SELECT coalesce(max(version), 0) FROM ledger_changes WHERE committed_at <= (SELECT t FROM cutoff)")}),
cur AS ({_LATEST})
SELECT category,
       count(*) FILTER (WHERE side = 'old' AND other IS NULL) AS restored,
       count(*) FILTER (WHERE side = 'old' AND other IS NOT NULL AND differs) AS changed,
       count(*) FILTER (WHERE side = 'cur' AND other IS NULL) AS removed,
       CAST(sum(amount) FILTER (WHERE side = 'cur') AS DECIMAL(20,2)) AS amount_before,
       CAST(sum(amount) FILTER (WHERE side = 'old') AS DECIMAL(20,2)) AS amount_after
FROM (
  SELECT 'old' AS side, o.category, o.amount, c.entry_id AS other,
         (o.amount, o.country, o.category, o.ts) IS DISTINCT FROM (c.amount, c.country, c.category, c.ts) AS differs
  FROM old o LEFT JOIN cur c ON o.entry_id = c.entry_id
  UNION ALL
  SELECT 'cur', c.category, c.amount, o.entry_id, false FROM cur c LEFT JOIN old o ON o.entry_id = c.entry_id)
GROUP BY category
"""

# A version touches the group an entry is in after it, and the group the entry was in before it.
LEDGER_SUMMARY_VIEW = f"""
WITH moves AS (
  SELECT *, lag(country) OVER w AS old_country, lag(category) OVER w AS old_category, NOT lag(is_delete) OVER w AS was_live
  FROM ledger_changes WINDOW w AS (PARTITION BY entry_id ORDER BY version)),
touched AS (
  SELECT country, category, version FROM moves WHERE NOT is_delete
  UNION ALL SELECT old_country, old_category, version FROM moves WHERE was_live),
latest AS (SELECT country, category, max(version) AS last_version FROM touched GROUP BY ALL)
SELECT s.country, s.category, count(*) AS entries, sum(amount) AS total_amount, max(amount) AS largest_amount,
       max(last_version) AS last_version
FROM ({_LATEST}) s JOIN latest l ON s.country IS NOT DISTINCT FROM l.country AND s.category = l.category
GROUP BY s.country, s.category
"""
