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
SELECT sub_category, count(*) AS rows, CAST(sum(sales) AS DECIMAL(38,2)) AS sales,
       (SELECT min(s.sub_category) FROM sub_category_map s
        WHERE lower(regexp_replace(s.sub_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
            = lower(regexp_replace(h.sub_category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS near_key
FROM home_market h
WHERE year(processed_date) IN (2024, 2025) AND category IS NULL
GROUP BY sub_category
