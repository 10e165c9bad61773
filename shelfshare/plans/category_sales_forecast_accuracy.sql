WITH current_market AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY processed_date, store_id, sub_category
                                     ORDER BY snapshot_at DESC, row_id DESC) AS rn
        FROM market_daily) WHERE rn = 1
), monthly AS (
    SELECT s.category, CAST(date_trunc('month', m.processed_date) AS DATE) AS month,
           CAST(coalesce(sum(m.sales), 0) AS DECIMAL(38,2)) AS sales
    FROM current_market m JOIN sub_category_map s ON m.sub_category = s.sub_category
    WHERE m.country_name = 'Northland' AND m.processed_date < DATE '2025-09-01'
    GROUP BY ALL
), starts AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-08-01', INTERVAL 1 MONTH)) AS DATE) AS start
), past AS (
    SELECT start, category, datediff('month', month, start) AS age, CAST(sales AS DOUBLE) AS sales
    FROM monthly JOIN starts ON month < start
), growth AS (
    SELECT a.start, a.category, sum(a.sales * pow(0.7, a.age)) / sum(b.sales * pow(0.7, a.age)) AS growth
    FROM past a JOIN past b ON a.start = b.start AND a.category = b.category AND b.age = a.age + 12
    WHERE a.age <= 12 AND b.sales > 0
    GROUP BY ALL
), level AS (
    SELECT start, category, coalesce(sum(sales * pow(0.7, age)) FILTER (age <= 12), 0)
           / (SELECT sum(pow(0.7, i)) FROM range(1, 13) t(i)) AS level
    FROM past GROUP BY ALL
), forecast AS (
    SELECT l.start, CAST(l.start + to_months(CAST(ahead AS INTEGER)) AS DATE) AS month, l.category,
           coalesce(p.sales * g.growth, l.level) AS forecast
    FROM level l CROSS JOIN range(3) r(ahead)
    LEFT JOIN growth g ON g.start = l.start AND g.category = l.category
    LEFT JOIN past p ON p.start = l.start AND p.category = l.category AND p.age = 12 - ahead
)
SELECT f.start, f.month, f.category, f.forecast, y.sales AS last_year,
       CAST(coalesce(m.sales, 0) AS DECIMAL(38,2)) AS actual,
       CASE WHEN m.sales > 0 THEN abs(f.forecast - CAST(m.sales AS DOUBLE)) / CAST(m.sales AS DOUBLE) * 100 END
           AS forecast_missed_pct,
       CASE WHEN m.sales > 0 THEN abs(CAST(y.sales AS DOUBLE) - CAST(m.sales AS DOUBLE)) / CAST(m.sales AS DOUBLE) * 100
           END AS last_year_missed_pct
FROM forecast f
LEFT JOIN monthly m ON m.category = f.category AND m.month = f.month
LEFT JOIN monthly y ON y.category = f.category AND y.month = f.month - INTERVAL 1 YEAR
WHERE f.month < DATE '2025-09-01'
