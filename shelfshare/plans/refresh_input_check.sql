-- Rows per feed and sale day, next to the mean of the same weekday in the four weeks before.
WITH newest AS (
    SELECT * FROM brand_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
), latest AS (
    SELECT * FROM market_daily
    QUALIFY row_number() OVER (PARTITION BY processed_date, store_id, sub_category
                               ORDER BY snapshot_at DESC, row_id DESC) = 1
), days AS (
    SELECT 'brand_lines' AS feed, try_cast(datestr AS DATE) AS day FROM newest
    WHERE portfolio = 'FOODSNACKS_NL' AND regexp_full_match(datestr, '\d{4}-\d{2}-\d{2}')
    UNION ALL
    SELECT 'market_daily', processed_date FROM latest WHERE country_name = 'Northland'
), counts AS (
    SELECT feed, day, count(*) AS n FROM days WHERE day IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT feed, CAST(d AS DATE) AS day
    FROM range(DATE '2024-01-01', DATE '2025-09-17', INTERVAL 1 DAY) AS r(d), (VALUES ('brand_lines'), ('market_daily')) AS f(feed)
), found AS (
    SELECT feed, day,
           coalesce((SELECT n FROM counts c WHERE c.feed = k.feed AND c.day = k.day), 0) AS rows,
           coalesce((SELECT sum(n) FROM counts c WHERE c.feed = k.feed
                     AND k.day - c.day IN (7, 14, 21, 28)), 0) / 4 AS usual_rows
    FROM calendar k
)
SELECT feed, day, rows, CAST(usual_rows AS DOUBLE) AS usual_rows,
       CASE WHEN rows = 0 THEN 'missing' WHEN rows < usual_rows / 2 THEN 'low' ELSE 'ok' END AS status
FROM found
