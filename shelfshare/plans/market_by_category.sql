WITH current_market AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY processed_date, store_id, sub_category
                                     ORDER BY snapshot_at DESC, row_id DESC) AS rn
        FROM market_daily) WHERE rn = 1
), home_market AS (
    SELECT m.*, s.category
    FROM current_market m LEFT JOIN sub_category_map s ON m.sub_category = s.sub_category
    WHERE m.country_name = 'Northland'
)
SELECT CAST(date_trunc('month', processed_date) AS DATE) AS month, category,
       CAST(sum(sales) AS DECIMAL(38,2)) AS market_sales
FROM home_market
WHERE category IS NOT NULL AND year(processed_date) IN (2024, 2025)
GROUP BY ALL
ORDER BY month, category
