"""Reference SQL (DuckDB dialect) for the churn jobs."""

# Columns of the subscriber extract with their Spark type names.
SUBSCRIBER_COLUMNS = [
    ("customerID", "string"), ("gender", "string"), ("seniorCitizen", "int"), ("partner", "string"),
    ("dependents", "string"), ("tenure", "int"), ("phoneService", "string"), ("multipleLines", "string"),
    ("internetService", "string"), ("onlineSecurity", "string"), ("onlineBackup", "string"),
    ("deviceProtection", "string"), ("techSupport", "string"), ("streamingTV", "string"),
    ("streamingMovies", "string"), ("contract", "string"), ("paperlessBilling", "string"),
    ("paymentMethod", "string"), ("monthlyCharges", "double"), ("totalCharges", "string"), ("churnString", "string"),
]


def _profile_part(name: str, kind: str) -> str:
    if kind == "string":
        stats = ", ".join(f"CAST(NULL AS DOUBLE) AS {s}" for s in ("mean", "stddev", "min", "p25", "p50", "p75", "max"))
    else:
        x = f'CAST("{name}" AS DOUBLE)'
        stats = (
            f"avg({x}) AS mean, stddev_samp({x}) AS stddev, min({x}) AS min, quantile_cont({x}, 0.25) AS p25, "
            f"quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, max({x}) AS max"
        )
    return f"""SELECT '{name}' AS column_name, '{kind}' AS data_type, count(*) AS rows, count("{name}") AS non_null, {stats} FROM subscribers"""


PROFILE_COLUMNS = "\nUNION ALL\n".join(_profile_part(n, k) for n, k in SUBSCRIBER_COLUMNS)

DISTRIBUTIONS = """
WITH b AS (SELECT min(tenure) AS tl, max(tenure) AS th, min(monthlyCharges) AS ml, max(monthlyCharges) AS mh FROM subscribers),
x AS (
  SELECT tenure, monthlyCharges,
    CASE WHEN tenure IS NULL THEN NULL WHEN th = tl THEN 1
         ELSE CAST(least(floor((tenure - tl) / CAST(th - tl AS DOUBLE) * 10) + 1, 10) AS INTEGER) END AS tb,
    CASE WHEN monthlyCharges IS NULL THEN NULL WHEN mh = ml THEN 1
         ELSE CAST(least(floor((monthlyCharges - ml) / (mh - ml) * 10) + 1, 10) AS INTEGER) END AS mb
  FROM subscribers, b)
SELECT 'tenure' AS x_column, tb AS x_bin, CAST(NULL AS VARCHAR) AS y_column, CAST(NULL AS INTEGER) AS y_bin, count(*) AS rows
FROM x WHERE tenure IS NOT NULL GROUP BY tb
UNION ALL
SELECT 'monthlyCharges', mb, NULL, NULL, count(*) FROM x WHERE monthlyCharges IS NOT NULL GROUP BY mb
UNION ALL
SELECT 'tenure', tb, 'monthlyCharges', mb, count(*) FROM x WHERE tenure IS NOT NULL AND monthlyCharges IS NOT NULL GROUP BY tb, mb
"""

_NUMERIC = """
WITH t AS (SELECT CAST(seniorCitizen AS DOUBLE) AS seniorCitizen, CAST(tenure AS DOUBLE) AS tenure, monthlyCharges,
                  TRY_CAST(trim(totalCharges) AS DOUBLE) AS totalCharges,
                  CASE churnString WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END AS churn FROM subscribers)
"""

_CORR_COLS = ["seniorCitizen", "tenure", "monthlyCharges", "totalCharges", "churn"]

CORRELATION_MATRIX = _NUMERIC + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
             AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN corr({a}, {b}) END AS corr FROM t"""
    for a in _CORR_COLS for b in _CORR_COLS
)

IMPUTE_MEAN = """
WITH t AS (SELECT customerID, monthlyCharges, TRY_CAST(trim(totalCharges) AS DOUBLE) AS totalCharges FROM subscribers)
SELECT customerID, coalesce(monthlyCharges, (SELECT avg(monthlyCharges) FROM t)) AS monthlyCharges,
       coalesce(totalCharges, (SELECT avg(totalCharges) FROM t)) AS totalCharges
FROM t
"""

IMPUTE_MODE = """
WITH m AS (SELECT gender FROM subscribers WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender ASC LIMIT 1)
SELECT customerID, coalesce(gender, (SELECT gender FROM m)) AS gender FROM subscribers
"""

INDEX_CATEGORIES = """
SELECT paymentMethod AS value, count(*) AS frequency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, paymentMethod ASC) - 1 AS DOUBLE) AS idx
FROM subscribers WHERE paymentMethod IS NOT NULL GROUP BY paymentMethod
"""

SUBSCRIBER_JOINED = "SELECT * FROM subscribers JOIN subscriber_profiles USING (customerID)"

_FEATURE_ROWS = """
WITH f AS (
  SELECT customerID, tenure, monthlyCharges, contract,
         CASE churnString WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn
  FROM subscribers
  WHERE seniorCitizen IS NOT NULL AND tenure IS NOT NULL AND monthlyCharges IS NOT NULL
    AND TRY_CAST(trim(totalCharges) AS DOUBLE) IS NOT NULL AND churnString IN ('Yes', 'No'))
"""

ACCURACY_F1 = _FEATURE_ROWS + """
, c AS (SELECT count(*) FILTER (WHERE churn = 1 AND p = 1) AS tp, count(*) FILTER (WHERE churn = 0 AND p = 1) AS fp,
               count(*) FILTER (WHERE churn = 0 AND p = 0) AS tn, count(*) FILTER (WHERE churn = 1 AND p = 0) AS fn
        FROM (SELECT churn, CASE WHEN contract = 'Month-to-month' AND tenure < 12 THEN 1 ELSE 0 END AS p FROM f))
SELECT tp, fp, tn, fn, CAST(tp + tn AS DOUBLE) / nullif(tp + fp + tn + fn, 0) AS accuracy,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
       2 * (CAST(tp AS DOUBLE) / nullif(tp + fp, 0)) * (CAST(tp AS DOUBLE) / nullif(tp + fn, 0))
         / nullif(CAST(tp AS DOUBLE) / nullif(tp + fp, 0) + CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS f1
FROM c
"""

ROC_AUC = _FEATURE_ROWS + """
, s AS (SELECT monthlyCharges / (tenure + 1) AS score,
               count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn = 0) AS neg
        FROM f GROUP BY 1),
  c AS (SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_upto FROM s),
  a AS (SELECT sum(CAST(pos AS DOUBLE) * (CAST(neg_upto - neg AS DOUBLE) + CAST(neg AS DOUBLE) / 2)) AS num,
               CAST(sum(pos) AS BIGINT) AS p, CAST(sum(neg) AS BIGINT) AS n FROM c)
SELECT CASE WHEN p > 0 AND n > 0 THEN num / (CAST(p AS DOUBLE) * CAST(n AS DOUBLE)) END AS auc,
       coalesce(p, 0) AS positives, coalesce(n, 0) AS negatives
FROM a
"""

SUBSCRIBER_TABLE_TASKS = """
SELECT s.* EXCLUDE (totalCharges, churnString), TRY_CAST(trim(s.totalCharges) AS DOUBLE) AS totalCharges, s.churnString AS churn,
       p.* EXCLUDE (customerID)
FROM subscribers s JOIN subscriber_profiles p ON s.customerID = p.customerID
WHERE isfinite(TRY_CAST(trim(s.totalCharges) AS DOUBLE))
"""
