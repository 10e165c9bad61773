WITH newest_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
        FROM brand_lines) WHERE rn = 1
), clean_lines AS (
    SELECT *, CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) AS sale_date
    FROM newest_lines
    WHERE regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
), current_market AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY processed_date, store_id, sub_category
                                     ORDER BY snapshot_at DESC, row_id DESC) AS rn
        FROM market_daily) WHERE rn = 1
), seen AS (
    SELECT store_id, city_id, merchant_type AS channel, sale_date AS day, 'brand_lines' AS feed FROM clean_lines
    UNION ALL
    SELECT store_id, city_id, business_type, processed_date, 'market_daily' FROM current_market
), stores AS (
    SELECT store_id, min(day) AS first_day, max(day) AS last_day,
           CASE WHEN count(DISTINCT feed) = 2 THEN 'both' ELSE min(feed) END AS feeds
    FROM seen WHERE store_id IS NOT NULL GROUP BY store_id
), places AS (
    SELECT store_id, city_id, row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, city_id) AS rn
    FROM seen WHERE city_id IN (SELECT city_id FROM cities) GROUP BY store_id, city_id
), channels AS (
    SELECT store_id, channel, row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, channel) AS rn
    FROM seen WHERE channel IS NOT NULL GROUP BY store_id, channel
)
SELECT s.store_id, c.city_id, c.city_name, c.country_name, coalesce(k.channel, 'UNKNOWN') AS channel,
       s.first_day, s.last_day, s.feeds
FROM stores s LEFT JOIN places p ON p.store_id = s.store_id AND p.rn = 1
LEFT JOIN channels k ON k.store_id = s.store_id AND k.rn = 1
LEFT JOIN cities c ON c.city_id = p.city_id
