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
),
w AS (
    SELECT store_id, year(sale_date) AS year, sales_amount FROM lines
    WHERE store_id IS NOT NULL AND month(sale_date) BETWEEN 1 AND 8
      AND year(sale_date) IN (2024, 2025)
), s AS (
    SELECT store_id,
           count(*) FILTER (WHERE year = 2024) AS np, count(*) FILTER (WHERE year = 2025) AS nc,
           sum(sales_amount) FILTER (WHERE year = 2024) AS sp,
           sum(sales_amount) FILTER (WHERE year = 2025) AS sc
    FROM w GROUP BY store_id
)
SELECT store_id,
       CAST(CASE WHEN np = 0 THEN 0 ELSE sp END AS DECIMAL(38,2)) AS sales_prev,
       CAST(CASE WHEN nc = 0 THEN 0 ELSE sc END AS DECIMAL(38,2)) AS sales_curr,
       CASE WHEN np > 0 AND nc > 0 THEN 'retained' WHEN np > 0 THEN 'lost' ELSE 'new' END AS status
FROM s
