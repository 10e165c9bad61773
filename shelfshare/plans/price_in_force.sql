WITH newest_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
        FROM brand_lines) WHERE rn = 1
), clean_lines AS (
    SELECT *, CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) AS sale_date
    FROM newest_lines
    WHERE regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
), lines AS (
    SELECT * FROM clean_lines
    WHERE portfolio = 'FOODSNACKS_NL' AND store_id IS NOT NULL AND item_name IS NOT NULL
), prices AS (
    SELECT store_id, item_name, sale_date, CAST(sum(sales_amount) AS DOUBLE) / CAST(sum(units) AS DOUBLE) AS price
    FROM lines WHERE units > 0 AND sales_amount IS NOT NULL GROUP BY ALL
), before AS (
    SELECT l.line_id, max(p.sale_date) AS priced_on
    FROM lines l JOIN prices p ON p.store_id = l.store_id AND p.item_name = l.item_name AND p.sale_date < l.sale_date
    GROUP BY l.line_id
)
SELECT l.line_id, l.sale_date,
       CASE WHEN l.units > 0 THEN CAST(l.sales_amount AS DOUBLE) / CAST(l.units AS DOUBLE) END AS unit_price,
       p.price AS price_before, b.priced_on
FROM lines l LEFT JOIN before b ON b.line_id = l.line_id
LEFT JOIN prices p ON p.store_id = l.store_id AND p.item_name = l.item_name AND p.sale_date = b.priced_on
