"""Reference SQL (DuckDB dialect) for the clickstream jobs."""

_RENAMED = """
WITH r AS (SELECT curr_title AS current_page_title, TRY_CAST(n AS INTEGER) AS click_count, prev_title AS previous_page_title
           FROM page_referrals)
"""

CLICKSTREAM_QUARANTINE = _RENAMED + """
SELECT *, list_filter([CASE WHEN NOT coalesce(click_count > 0, false) THEN 'valid_count' END,
                       CASE WHEN current_page_title IS NULL THEN 'valid_current_page' END], lambda x: x IS NOT NULL) AS failed_rules,
       coalesce(click_count > 0, false) AND current_page_title IS NOT NULL AS valid
FROM r
"""

TOP_REFERRERS = _RENAMED + """
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, previous_page_title ASC NULLS LAST) AS INTEGER) AS rank,
       previous_page_title AS referrer, click_count
FROM r WHERE current_page_title = 'Apache_Spark' AND click_count > 0
ORDER BY click_count DESC, previous_page_title ASC NULLS LAST LIMIT 10
"""

CLICKSTREAM_EXPECTATION_METRICS = _RENAMED + """
SELECT 'valid_current_page' AS rule, 'warn' AS action, count(*) FILTER (WHERE current_page_title IS NULL) AS violations,
       count(*) AS rows, count(*) - count(*) FILTER (WHERE current_page_title IS NULL) AS passed FROM r
UNION ALL
SELECT 'valid_count', 'fail', count(*) FILTER (WHERE NOT coalesce(click_count > 0, false)), count(*),
       count(*) - count(*) FILTER (WHERE NOT coalesce(click_count > 0, false)) FROM r
"""
