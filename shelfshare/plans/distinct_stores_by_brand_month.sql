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
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, brand, count(*) AS lines,
       count(DISTINCT store_id) AS distinct_stores, count(DISTINCT order_id) AS distinct_orders
FROM lines
WHERE year(sale_date) IN (2024, 2025) AND brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full')
GROUP BY ALL
