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
SELECT m.row_id, s.category, s.category IS NOT NULL AS tracked
FROM current_market m LEFT JOIN sub_category_map s ON m.sub_category = s.sub_category
