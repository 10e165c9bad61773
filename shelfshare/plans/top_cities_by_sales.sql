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
per_city AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, city_id, sum(sales_amount) AS sales
    FROM lines WHERE year(sale_date) IN (2024, 2025) AND city_id IS NOT NULL
    GROUP BY ALL HAVING sum(sales_amount) IS NOT NULL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY sales DESC, city_id ASC) AS INTEGER) AS rank
    FROM per_city
)
SELECT month, rank, city_id, c.city_name, CAST(sales AS DECIMAL(38,2)) AS sales
FROM ranked LEFT JOIN cities c USING (city_id)
WHERE rank <= 10
