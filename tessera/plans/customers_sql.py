"""Reference SQL (DuckDB dialect) for the customer change-feed jobs."""

CUSTOMER_CDC_CLEAN = """
SELECT id, firstname, lastname, email, address, operation,
       try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') AS operation_date, source_file
FROM customer_feed
WHERE _rescued_data IS NULL AND id IS NOT NULL AND operation IN ('APPEND', 'UPDATE', 'DELETE')
  AND try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') IS NOT NULL
"""

_EVENTS = "WITH clean AS (" + CUSTOMER_CDC_CLEAN + """),
events AS (SELECT id, firstname, lastname, email, address, operation, operation_date, min(source_file) AS source_file
           FROM clean GROUP BY ALL),
ordered AS (
  SELECT *, row_number() OVER w AS pos, lead(operation_date) OVER w AS next_ts
  FROM events
  WINDOW w AS (PARTITION BY id ORDER BY operation_date, operation = 'DELETE', source_file,
                                        email NULLS FIRST, firstname NULLS FIRST, lastname NULLS FIRST, address NULLS FIRST))
"""

CUSTOMER_SCD1 = _EVENTS + """
SELECT id, firstname, lastname, email, address, operation_date AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS r FROM ordered)
WHERE r = 1 AND operation <> 'DELETE'
"""

CUSTOMER_SCD2 = _EVENTS + """
SELECT id, firstname, lastname, email, address, operation_date AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_current
FROM ordered WHERE operation <> 'DELETE'
"""

CUSTOMER_HISTORY_COUNTS = "WITH scd2 AS (" + CUSTOMER_SCD2 + """)
SELECT id, count(*) AS versions, count(firstname) AS firstname_count, count(lastname) AS lastname_count,
       count(email) AS email_count, count(address) AS address_count
FROM scd2 GROUP BY id
"""
