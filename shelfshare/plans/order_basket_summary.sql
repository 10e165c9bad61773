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
    SELECT * FROM clean_lines WHERE portfolio = 'FOODSNACKS_NL'
)
SELECT order_id, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales, count(DISTINCT brand) AS brands,
       min(sale_date) AS first_sale, min(store_id COLLATE "binary") AS store_id
FROM lines WHERE order_id IS NOT NULL
GROUP BY order_id
