-- Every closed month's estimate as of its 17th, from the snapshots taken before.
WITH months AS (
    SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 16 DAY AS TIMESTAMP) AS cutoff
    FROM range(DATE '2023-01-01', DATE '2025-09-01', INTERVAL 1 MONTH) AS r(m)
), seen_by AS (
    SELECT months.month AS known_in, market_daily.*
    FROM months JOIN market_daily ON timezone('UTC', snapshot_at) < cutoff
    QUALIFY row_number() OVER (PARTITION BY months.month, processed_date, store_id, sub_category
                               ORDER BY snapshot_at DESC, row_id DESC) = 1
), known AS (
    SELECT known_in, CAST(date_trunc('month', processed_date) AS DATE) AS month, category, sum(sales) AS sales
    FROM seen_by JOIN sub_category_map USING (sub_category)
    WHERE country_name = 'Northland' GROUP BY ALL
), latest AS (
    SELECT * FROM market_daily
    QUALIFY row_number() OVER (PARTITION BY processed_date, store_id, sub_category
                               ORDER BY snapshot_at DESC, row_id DESC) = 1
), actual AS (
    SELECT CAST(date_trunc('month', processed_date) AS DATE) AS month, category, sum(sales) AS actual
    FROM latest JOIN sub_category_map USING (sub_category)
    WHERE country_name = 'Northland' GROUP BY ALL
), parts AS (
    SELECT m.month, c.category,
           coalesce((SELECT sum(sales) FROM known k WHERE k.known_in = m.month AND k.month = m.month
                     AND k.category = c.category), 0) AS sales_so_far,
           coalesce((SELECT sum(sales) FROM known k WHERE k.known_in = k.month AND k.category = c.category
                     AND k.month < m.month AND k.month >= m.month - INTERVAL 12 MONTH), 0) AS seen,
           coalesce((SELECT sum(sales) FROM known k WHERE k.known_in = m.month AND k.category = c.category
                     AND k.month < m.month AND k.month >= m.month - INTERVAL 12 MONTH), 0) AS complete,
           coalesce((SELECT sum(actual) FROM actual a WHERE a.month = m.month AND a.category = c.category), 0) AS actual
    FROM months m CROSS JOIN (SELECT DISTINCT category FROM sub_category_map) c
    WHERE m.month >= DATE '2024-01-01'
), estimates AS (
    SELECT *, CAST(sales_so_far AS DOUBLE) * CAST(complete AS DOUBLE) / nullif(CAST(seen AS DOUBLE), 0) AS estimate
    FROM parts
), errors AS (
    SELECT *, (estimate - CAST(actual AS DOUBLE)) / nullif(CAST(actual AS DOUBLE), 0) * 100 AS error_pct
    FROM estimates
)
SELECT month, category, sales_so_far, estimate, actual, error_pct, error_pct BETWEEN -10 AND 10 AS within_bound
FROM errors
