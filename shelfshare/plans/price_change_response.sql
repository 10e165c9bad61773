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
      AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2025-09-17'
), prices AS (
    SELECT store_id, item_name, sale_date, CAST(sum(sales_amount) AS DOUBLE) / CAST(sum(units) AS DOUBLE) AS price
    FROM lines WHERE units > 0 AND sales_amount IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT now.store_id, now.item_name, now.sale_date AS changed_on, old.price AS price_before, now.price
    FROM prices now ASOF JOIN prices old
      ON now.store_id = old.store_id AND now.item_name = old.item_name AND now.sale_date > old.sale_date
    WHERE old.price <> 0 AND abs(now.price / old.price - 1) >= 0.05
      AND now.sale_date BETWEEN DATE '2024-01-29' AND DATE '2025-08-21'
)
SELECT c.*, CAST(coalesce(sum(l.units) FILTER (l.sale_date < c.changed_on), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(l.units) FILTER (l.sale_date >= c.changed_on), 0) AS BIGINT) AS units_after
FROM changes c JOIN lines l ON l.store_id = c.store_id AND l.item_name = c.item_name
 AND l.sale_date BETWEEN c.changed_on - 28 AND c.changed_on + 27
GROUP BY ALL
