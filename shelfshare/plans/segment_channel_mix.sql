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
cells AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, coalesce(merchant_type, 'UNKNOWN') AS channel,
           CASE WHEN contains(merchant_segment, 'SMB') THEN 'SMB' ELSE 'Enterprise' END AS segment,
           sum(sales_amount) AS sales
    FROM lines WHERE year(sale_date) IN (2024, 2025)
    GROUP BY ALL
), months AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(sales_amount) AS total FROM lines WHERE year(sale_date) IN (2024, 2025) GROUP BY ALL
)
SELECT month, channel, segment, CAST(sales AS DECIMAL(38,2)) AS sales,
       CASE WHEN total = 0 OR total IS NULL THEN NULL ELSE CAST(sales AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct_of_month
FROM cells JOIN months USING (month)
