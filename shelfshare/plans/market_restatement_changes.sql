WITH keyed AS (
    SELECT DISTINCT * FROM market_daily
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY processed_date, store_id, sub_category
                              ORDER BY snapshot_at ASC, row_id ASC) AS first_rank,
           row_number() OVER (PARTITION BY processed_date, store_id, sub_category
                              ORDER BY snapshot_at DESC, row_id DESC) AS last_rank,
           count(DISTINCT row_id) OVER (PARTITION BY processed_date, store_id, sub_category) AS versions
    FROM keyed
), firsts AS (
    SELECT processed_date, store_id, sub_category, versions, sales AS first_sales, snapshot_at AS first_at
    FROM ranked WHERE first_rank = 1
), lasts AS (
    SELECT processed_date, store_id, sub_category, sales AS last_sales, snapshot_at AS last_at
    FROM ranked WHERE last_rank = 1
)
SELECT f.processed_date, f.store_id, f.sub_category, f.versions, f.first_sales, l.last_sales,
       CAST(l.last_sales - f.first_sales AS DECIMAL(19,2)) AS change, f.first_at, l.last_at
FROM firsts f JOIN lasts l
  ON f.processed_date = l.processed_date
 AND f.store_id IS NOT DISTINCT FROM l.store_id
 AND f.sub_category IS NOT DISTINCT FROM l.sub_category
WHERE f.versions >= 2
