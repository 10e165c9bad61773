WITH newest_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
        FROM brand_lines) WHERE rn = 1
), clean_lines AS (
    SELECT *, CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) AS sale_date
    FROM newest_lines
    WHERE regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
), sold AS (
    SELECT * FROM clean_lines
    WHERE portfolio = 'FOODSNACKS_NL' AND year(sale_date) IN (2024, 2025) AND order_id IS NOT NULL
      AND brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full')
), channels AS (
    SELECT order_id, coalesce(min(merchant_type), 'UNKNOWN') AS channel FROM sold GROUP BY order_id
), baskets AS (
    SELECT DISTINCT channel, order_id, brand FROM sold JOIN channels USING (order_id)
), orders AS (
    SELECT channel, count(*) AS n FROM channels GROUP BY channel
), single AS (
    SELECT channel, brand, count(*) AS orders FROM baskets GROUP BY ALL
), pairs AS (
    SELECT a.channel, a.brand AS brand_a, b.brand AS brand_b, count(*) AS orders_both
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.brand < b.brand GROUP BY ALL
)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       p.orders_both * CAST(o.n AS DOUBLE) / a.orders / b.orders AS lift
FROM pairs p JOIN orders o USING (channel)
JOIN single a ON a.channel = p.channel AND a.brand = p.brand_a
JOIN single b ON b.channel = p.channel AND b.brand = p.brand_b
