"""Reference SQL (DuckDB dialect) for the retail jobs, used by the tests as an independent oracle.

Each constant states in plain SQL what the Spark job of the same name returns,
over views named like the landed tables.
"""

SILVER_PURCHASES = r"""
SELECT transaction_id, customer_id, product_id, store_id, quantity, transaction_date,
       CAST(total_price AS DECIMAL(18,2)) AS total_price, channel, source_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') DESC NULLS LAST,
             source_file DESC NULLS LAST, total_price DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, store_id DESC NULLS LAST, quantity DESC NULLS LAST,
             transaction_date DESC NULLS LAST, channel DESC NULLS LAST) AS rn
  FROM purchases)
WHERE rn = 1 AND customer_id IS NOT NULL AND quantity > 0 AND total_price IS NOT NULL
"""

_WITH_SILVER = "WITH silver AS (" + SILVER_PURCHASES + ")\n"

_TRIM = r"regexp_replace({c}, '^[\s\x{{3000}}]+|[\s\x{{3000}}]+$', '', 'g')"

CLEAN_SHOPPERS = f"""
SELECT customer_id,
       {_TRIM.format(c='name')} AS name,
       CASE WHEN age BETWEEN 1 AND 119 THEN age END AS age,
       CASE lower({_TRIM.format(c='gender')}) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female'
            WHEN 'other' THEN 'Other' END AS gender,
       {_TRIM.format(c='membership')} AS membership
FROM shoppers
"""

SALES_ENRICHED = _WITH_SILVER + f""", people AS ({CLEAN_SHOPPERS})
SELECT s.transaction_id, s.transaction_date, s.customer_id, c.age, c.gender, c.membership,
       s.product_id, p.product_name, p.category, p.price,
       s.store_id, {_TRIM.format(c='st.store_name')} AS store_name, st.location,
       s.quantity, s.total_price, s.channel
FROM silver s
LEFT JOIN people c ON s.customer_id = c.customer_id
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN stores st ON s.store_id = st.store_id
"""

MONTHLY_STORE_CATEGORY_SALES = _WITH_SILVER + """
SELECT s.store_id, p.category, strftime(s.transaction_date, '%Y-%m') AS month,
       CAST(sum(s.total_price) AS DECIMAL(28,2)) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.total_price) AS DOUBLE) / CAST(sum(s.quantity) AS DOUBLE) AS avg_unit_price
FROM silver s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2, 3
"""

SEGMENT_SPENDING = _WITH_SILVER + f""", people AS ({CLEAN_SHOPPERS})
SELECT CAST(floor(c.age / 10) * 10 AS INTEGER) AS age_band, c.gender, c.membership,
       CAST(sum(s.total_price) AS DOUBLE) / count(*) AS avg_spend, count(*) AS transactions
FROM silver s LEFT JOIN people c ON s.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""

PRODUCT_SALES_REVIEWS = _WITH_SILVER + """
, sales AS (SELECT product_id, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue,
                   CAST(sum(quantity) AS BIGINT) AS units FROM silver GROUP BY 1),
  rv AS (SELECT product_id, avg(rating) AS avg_rating, count(*) AS review_count
         FROM (SELECT DISTINCT review_id, product_id, rating FROM reviews)
         WHERE rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT s.product_id, s.revenue, s.units, rv.avg_rating, coalesce(rv.review_count, 0) AS review_count
FROM sales s LEFT JOIN rv ON s.product_id = rv.product_id
"""

RATING_SALES_QUADRANTS = "WITH psr AS (" + PRODUCT_SALES_REVIEWS + """),
  rated AS (SELECT * FROM psr WHERE avg_rating IS NOT NULL),
  med AS (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS mr, quantile_cont(avg_rating, 0.5) AS ma,
                 CASE WHEN stddev_samp(avg_rating) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0
                      THEN corr(avg_rating, CAST(revenue AS DOUBLE)) END AS r FROM rated)
SELECT CASE WHEN avg_rating >= ma THEN 'high_rating_' ELSE 'low_rating_' END ||
       CASE WHEN CAST(revenue AS DOUBLE) >= mr THEN 'high_sales' ELSE 'low_sales' END AS quadrant,
       count(*) AS products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, any_value(r) AS correlation
FROM rated, med GROUP BY 1
"""

CUSTOMER_SUMMARY = _WITH_SILVER + """
SELECT customer_id, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_spend,
       CAST(sum(total_price) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS avg_unit_price, count(*) AS purchases
FROM silver GROUP BY 1
"""

STORE_MONTHLY_SUMMARY = _WITH_SILVER + """
SELECT store_id, strftime(transaction_date, '%Y-%m') AS month,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue, count(*) AS transactions
FROM silver GROUP BY 1, 2
"""

SALES_RANKING = _WITH_SILVER + """
, located AS (SELECT s.*, st.location FROM silver s LEFT JOIN stores st ON s.store_id = st.store_id),
  total AS (SELECT CAST(sum(total_price) AS DOUBLE) AS t FROM silver),
  agg AS (
    SELECT 'store' AS dimension, CAST(store_id AS VARCHAR) AS member, sum(total_price) AS revenue FROM located GROUP BY 2
    UNION ALL SELECT 'location', location, sum(total_price) FROM located GROUP BY 2
    UNION ALL SELECT 'product', CAST(product_id AS VARCHAR), sum(total_price) FROM located GROUP BY 2),
  ranked AS (SELECT *, rank() OVER (PARTITION BY dimension ORDER BY revenue DESC) AS rnk FROM agg)
SELECT dimension, member, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(rnk AS INTEGER) AS rank,
       CAST(revenue AS DOUBLE) / total.t AS share
FROM ranked, total WHERE rnk <= 10
"""

MONTHLY_TREND = _WITH_SILVER + """
, per AS (SELECT date_trunc('month', transaction_date) AS m, sum(total_price) AS rev, count(*) AS n FROM silver GROUP BY 1),
  spine AS (SELECT unnest(generate_series((SELECT min(m) FROM per), (SELECT max(m) FROM per), INTERVAL 1 MONTH)) AS m),
  filled AS (SELECT spine.m, CAST(coalesce(per.rev, 0) AS DECIMAL(28,2)) AS revenue, coalesce(per.n, 0) AS transactions
             FROM spine LEFT JOIN per ON spine.m = per.m)
SELECT strftime(m, '%Y-%m') AS month, revenue, CAST(transactions AS BIGINT) AS transactions,
       CAST(revenue - lag(revenue) OVER (ORDER BY m) AS DECIMAL(29,2)) AS change,
       CAST(revenue - lag(revenue) OVER (ORDER BY m) AS DOUBLE) / CAST(nullif(lag(revenue) OVER (ORDER BY m), 0) AS DOUBLE) AS change_pct
FROM filled
"""

RFM_SEGMENTS = _WITH_SILVER + """
, per AS (SELECT customer_id, CAST((SELECT max(transaction_date) FROM silver) + 1 - max(transaction_date) AS INTEGER) AS recency_days,
                 count(*) AS frequency, CAST(sum(total_price) AS DECIMAL(28,2)) AS monetary FROM silver GROUP BY 1),
  cuts AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
                  quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS m FROM per),
  scored AS (
    SELECT customer_id, recency_days, frequency, monetary,
      CAST(5 - ((recency_days > r[1])::INT + (recency_days > r[2])::INT + (recency_days > r[3])::INT + (recency_days > r[4])::INT) AS INTEGER) AS r_score,
      CAST(1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT + (frequency > f[4])::INT AS INTEGER) AS f_score,
      CAST(1 + (CAST(monetary AS DOUBLE) > m[1])::INT + (CAST(monetary AS DOUBLE) > m[2])::INT + (CAST(monetary AS DOUBLE) > m[3])::INT + (CAST(monetary AS DOUBLE) > m[4])::INT AS INTEGER) AS m_score
    FROM per, cuts)
SELECT *, CASE WHEN r_score = 5 AND f_score = 5 AND m_score = 5 THEN 'VIP'
               ELSE r_score || '-' || f_score || '-' || m_score END AS segment
FROM scored
"""

CUSTOMER_LTV = _WITH_SILVER + """
, per AS (SELECT customer_id, count(*) AS transactions, CAST(sum(total_price) AS DOUBLE) AS spend,
                 CAST(greatest((year(max(transaction_date)) - year(min(transaction_date))) * 12
                      + month(max(transaction_date)) - month(min(transaction_date)) + 1, 1) AS INTEGER) AS active_months
          FROM silver GROUP BY 1)
SELECT customer_id, transactions, active_months, spend / transactions AS avg_purchase,
       CAST(transactions AS DOUBLE) / active_months AS purchases_per_month,
       (spend / transactions) * (CAST(transactions AS DOUBLE) / active_months) * 12.0 AS ltv_12m
FROM per
"""

ABC_CLASSES = _WITH_SILVER + """
, per AS (SELECT product_id, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue FROM silver GROUP BY 1),
  cum AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
                 sum(revenue) OVER () AS t FROM per)
SELECT product_id, revenue, CAST(c AS DOUBLE) / CAST(t AS DOUBLE) AS cum_share,
       CASE WHEN CAST(c - revenue AS DOUBLE) / CAST(t AS DOUBLE) < 0.7 THEN 'A'
            WHEN CAST(c - revenue AS DOUBLE) / CAST(t AS DOUBLE) < 0.9 THEN 'B' ELSE 'C' END AS class
FROM cum
"""

SEASONALITY = _WITH_SILVER + """
, wd AS (SELECT 'weekday' AS unit, b AS bucket FROM range(1, 8) t(b)),
  mo AS (SELECT 'month' AS unit, b AS bucket FROM range(1, 13) t(b)),
  spine AS (SELECT * FROM wd UNION ALL SELECT * FROM mo),
  agg AS (SELECT 'weekday' AS unit, isodow(transaction_date) AS bucket, sum(total_price) AS rev FROM silver GROUP BY 2
          UNION ALL SELECT 'month', month(transaction_date), sum(total_price) FROM silver GROUP BY 2),
  filled AS (SELECT spine.unit, CAST(spine.bucket AS INTEGER) AS bucket, CAST(coalesce(agg.rev, 0) AS DECIMAL(28,2)) AS revenue
             FROM spine LEFT JOIN agg ON spine.unit = agg.unit AND spine.bucket = agg.bucket)
SELECT unit, bucket, revenue,
       CAST(revenue AS DOUBLE) / (CAST(sum(revenue) OVER (PARTITION BY unit) AS DOUBLE) / count(*) OVER (PARTITION BY unit)) AS index
FROM filled
"""

INVENTORY_COVER = _WITH_SILVER + """
, stock AS (SELECT store_id, product_id, CAST(sum(stock) AS BIGINT) AS stock FROM stock_levels GROUP BY 1, 2),
  sold AS (SELECT store_id, product_id, sum(quantity) AS units FROM silver
           WHERE transaction_date > (SELECT max(transaction_date) FROM silver) - 30 GROUP BY 1, 2),
  j AS (SELECT s.store_id, s.product_id, s.stock, CAST(coalesce(sold.units, 0) AS DOUBLE) / 30.0 AS daily_units
        FROM stock s LEFT JOIN sold ON s.store_id = sold.store_id AND s.product_id = sold.product_id)
SELECT *, CASE WHEN daily_units <> 0 THEN CAST(stock AS DOUBLE) / daily_units END AS days_of_cover,
       coalesce(CASE WHEN daily_units <> 0 THEN CAST(stock AS DOUBLE) / daily_units END < 7, false) AS reorder
FROM j
"""

_FLAGGED = """
WITH flagged AS (
  SELECT p.*,
    p.customer_id IN (SELECT customer_id FROM shoppers) AS known_customer,
    p.product_id IN (SELECT product_id FROM products) AS known_product,
    p.store_id IN (SELECT store_id FROM stores) AS known_store
  FROM purchases p),
rules AS (
  SELECT *,
    coalesce(customer_id IS NOT NULL, false) AS ok_customer_present,
    coalesce(quantity > 0, false) AS ok_quantity_positive,
    coalesce(total_price IS NOT NULL, false) AS ok_price_present,
    coalesce(known_customer, false) AS ok_known_customer,
    coalesce(known_product, false) AS ok_known_product,
    coalesce(known_store, false) AS ok_known_store
  FROM flagged)
"""

PURCHASE_RULE_COUNTS = _FLAGGED + """
SELECT rule, violations, rows FROM (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE NOT ok_customer_present) AS customer_present,
    count(*) FILTER (WHERE NOT ok_quantity_positive) AS quantity_positive,
    count(*) FILTER (WHERE NOT ok_price_present) AS price_present,
    count(*) FILTER (WHERE NOT ok_known_customer) AS known_customer,
    count(*) FILTER (WHERE NOT ok_known_product) AS known_product,
    count(*) FILTER (WHERE NOT ok_known_store) AS known_store
  FROM rules)
UNPIVOT (violations FOR rule IN (customer_present, quantity_positive, price_present, known_customer, known_product, known_store))
"""

PURCHASE_QUARANTINE = _FLAGGED + """
, named AS (
  SELECT *, list_filter([
      CASE WHEN NOT ok_customer_present THEN 'customer_present' END,
      CASE WHEN NOT ok_known_customer THEN 'known_customer' END,
      CASE WHEN NOT ok_known_product THEN 'known_product' END,
      CASE WHEN NOT ok_known_store THEN 'known_store' END,
      CASE WHEN NOT ok_price_present THEN 'price_present' END,
      CASE WHEN NOT ok_quantity_positive THEN 'quantity_positive' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM rules)
SELECT transaction_id, customer_id, product_id, store_id, quantity, transaction_date, total_price, channel, source_file,
       failed_rules, len(failed_rules) = 0 AS valid
FROM named
"""

DAILY_QUALITY_REPORT = _FLAGGED + r"""
, per AS (
  SELECT CAST(strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) AS load_day, count(*) AS rows,
    count(*) FILTER (WHERE NOT ok_customer_present) AS customer_present,
    count(*) FILTER (WHERE NOT ok_quantity_positive) AS quantity_positive,
    count(*) FILTER (WHERE NOT ok_price_present) AS price_present,
    count(*) FILTER (WHERE NOT ok_known_customer) AS known_customer,
    count(*) FILTER (WHERE NOT ok_known_product) AS known_product,
    count(*) FILTER (WHERE NOT ok_known_store) AS known_store,
    count(*) FILTER (WHERE NOT (ok_customer_present AND ok_quantity_positive AND ok_price_present
                                AND ok_known_customer AND ok_known_product AND ok_known_store)) AS all_rules
  FROM rules GROUP BY 1),
  long AS (UNPIVOT per ON customer_present, quantity_positive, price_present, known_customer, known_product, known_store, all_rules
           INTO NAME rule VALUE failures)
SELECT load_day, rule, rows, failures, CAST(failures AS DOUBLE) / rows AS error_rate, 1 - CAST(failures AS DOUBLE) / rows AS pass_rate
FROM long
"""

KEY_VIOLATIONS = """
WITH p AS (SELECT 'purchases' AS table_name, CAST(transaction_id AS VARCHAR) AS key_text, transaction_id IS NULL AS nk,
                  count(*) AS rows, count(DISTINCT purchases) AS distinct_rows FROM purchases GROUP BY transaction_id),
     r AS (SELECT 'reviews', CAST(review_id AS VARCHAR), review_id IS NULL, count(*), count(DISTINCT reviews)
           FROM reviews GROUP BY review_id),
     s AS (SELECT 'stock_levels', coalesce(CAST(store_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(product_id AS VARCHAR), 'NULL'),
                  store_id IS NULL OR product_id IS NULL, count(*), count(DISTINCT stock_levels)
           FROM stock_levels GROUP BY store_id, product_id),
     u AS (SELECT * FROM p UNION ALL SELECT * FROM r UNION ALL SELECT * FROM s)
SELECT table_name, coalesce(key_text, 'NULL') AS key_text, rows, distinct_rows,
       CASE WHEN nk THEN 'null_key' ELSE 'duplicate' END AS reason
FROM u WHERE nk OR rows > 1
"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}>{p}.{pc}' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT {cc}) AS orphan_keys
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, cc, p, pc in [
        ("purchases", "customer_id", "shoppers", "customer_id"),
        ("purchases", "product_id", "products", "product_id"),
        ("purchases", "store_id", "stores", "store_id"),
        ("reviews", "product_id", "products", "product_id"),
        ("reviews", "customer_id", "shoppers", "customer_id"),
        ("stock_levels", "product_id", "products", "product_id"),
        ("stock_levels", "store_id", "stores", "store_id"),
    ]
)

DEDUPE_REVIEWS = "SELECT DISTINCT * FROM reviews"

PURCHASE_OUTLIERS_IQR = _WITH_SILVER + """
, q AS (SELECT quantile_cont(CAST(total_price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total_price AS DOUBLE), 0.75) AS q3 FROM silver)
SELECT silver.* FROM silver, q
WHERE CAST(total_price AS DOUBLE) >= q1 - 1.5 * (q3 - q1) AND CAST(total_price AS DOUBLE) <= q3 + 1.5 * (q3 - q1)
"""

LOAD_RECONCILIATION = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') DESC NULLS LAST,
             source_file DESC NULLS LAST, total_price DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, store_id DESC NULLS LAST, quantity DESC NULLS LAST,
             transaction_date DESC NULLS LAST, channel DESC NULLS LAST) AS rn
  FROM purchases),
  kept AS (SELECT *, customer_id IS NOT NULL AND coalesce(quantity > 0, false) AND total_price IS NOT NULL AS ok FROM ranked WHERE rn = 1)
SELECT f.source_file, f.landed,
       coalesce(k.silver, 0) AS silver, coalesce(k.invalid, 0) AS invalid,
       f.landed - coalesce(k.silver, 0) - coalesce(k.invalid, 0) AS superseded,
       CAST(0 AS BIGINT) AS unexplained
FROM (SELECT source_file, count(*) AS landed FROM purchases GROUP BY 1) f
LEFT JOIN (SELECT source_file, count(*) FILTER (WHERE ok) AS silver, count(*) FILTER (WHERE NOT ok) AS invalid
           FROM kept GROUP BY 1) k ON f.source_file = k.source_file
"""

SHOPPER_CLEANSE = CLEAN_SHOPPERS

ROW_IDS = """
SELECT row_number() OVER (ORDER BY transaction_id ASC NULLS FIRST, source_file ASC NULLS FIRST, transaction_date ASC NULLS FIRST,
         customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, store_id ASC NULLS FIRST, quantity ASC NULLS FIRST,
         total_price ASC NULLS FIRST, channel ASC NULLS FIRST) AS row_id, *
FROM purchases
"""

_KEPT_FILES = """purchases WHERE NOT coalesce(try_strptime(regexp_extract(source_file, '(\\d{8})', 1), '%Y%m%d')
                                     BETWEEN DATE '2025-06-01' AND DATE '2025-06-30', false)"""

RETAIL_LOAD_ROLLBACK = f"""
WITH b AS ({SILVER_PURCHASES}), a AS ({SILVER_PURCHASES.replace("FROM purchases", "FROM " + _KEPT_FILES)})
SELECT transaction_id, 'removed' AS change, customer_id, product_id, store_id, quantity, transaction_date, total_price, channel, source_file
FROM b WHERE transaction_id NOT IN (SELECT transaction_id FROM a)
UNION ALL
SELECT transaction_id, CASE WHEN transaction_id IN (SELECT transaction_id FROM b) THEN 'reverted' ELSE 'restored' END,
       customer_id, product_id, store_id, quantity, transaction_date, total_price, channel, source_file
FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""

PRICE_BAND_OUTLIERS = f"""
WITH judged AS (
    SELECT s.transaction_id, s.product_id, s.quantity, s.total_price, p.price,
           round(CASE WHEN p.price > 0 THEN CAST(s.total_price AS DOUBLE) / s.quantity / p.price END, 6) AS ratio
    FROM ({SILVER_PURCHASES}) s LEFT JOIN products p USING (product_id))
SELECT *, CASE WHEN ratio < 0.7 THEN 'below' ELSE 'above' END AS side FROM judged WHERE ratio < 0.7 OR ratio > 1.03
"""

VIP_TRAITS = f"""
WITH groups AS (SELECT customer_id, segment = 'VIP' AS vip FROM ({RFM_SEGMENTS})),
sales AS (SELECT * FROM ({SALES_ENRICHED})),
people AS (SELECT DISTINCT customer_id, age, gender, membership FROM sales),
spent AS (SELECT customer_id, category, sum(total_price) AS spent FROM sales WHERE category IS NOT NULL GROUP BY ALL),
tops AS (SELECT customer_id, category FROM spent QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spent DESC, category) = 1),
traits AS (
    SELECT vip, 'age_band' AS trait, CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) AS value FROM groups JOIN people USING (customer_id)
    UNION ALL SELECT vip, 'gender', gender FROM groups JOIN people USING (customer_id)
    UNION ALL SELECT vip, 'membership', membership FROM groups JOIN people USING (customer_id)
    UNION ALL SELECT vip, 'top_category', category FROM groups LEFT JOIN tops USING (customer_id)),
counts AS (SELECT trait, value, count(*) FILTER (vip) AS vip_customers, count(*) FILTER (NOT vip) AS other_customers FROM traits GROUP BY trait, value),
sizes AS (SELECT nullif(count(*) FILTER (vip), 0) AS vips, nullif(count(*) FILTER (NOT vip), 0) AS others FROM groups)
SELECT trait, value, vip_customers, other_customers, vip_customers / vips AS vip_share, other_customers / others AS other_share,
       (vip_customers / vips) / nullif(other_customers / others, 0) AS lift
FROM counts, sizes
"""

PRODUCT_MARGIN = _WITH_SILVER + """, margins AS (
  SELECT s.product_id, sum(quantity)::BIGINT AS units, sum(s.total_price) AS revenue,
         any_value(c.unit_cost)::DECIMAL(18,2) * sum(quantity)::BIGINT AS cost
  FROM silver s LEFT JOIN unit_costs c USING (product_id) GROUP BY s.product_id)
SELECT *, revenue - cost AS profit, (revenue - cost)::DOUBLE / nullif(revenue, 0)::DOUBLE AS profit_rate,
       (revenue - cost)::DOUBLE / nullif((SELECT sum(revenue - cost) FROM margins), 0)::DOUBLE AS contribution
FROM margins
"""
