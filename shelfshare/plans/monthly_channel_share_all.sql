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
current_market AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY processed_date, store_id, sub_category
                                     ORDER BY snapshot_at DESC, row_id DESC) AS rn
        FROM market_daily) WHERE rn = 1
), home_market AS (
    SELECT m.*, s.category
    FROM current_market m LEFT JOIN sub_category_map s ON m.sub_category = s.sub_category
    WHERE m.country_name = 'Northland'
),
brand AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(sales_amount) AS brand_sales
    FROM lines WHERE year(sale_date) IN (2024, 2025)
    GROUP BY ALL
), market AS (
    SELECT business_type AS channel, CAST(date_trunc('month', processed_date) AS DATE) AS month,
           sum(sales) AS market_sales
    FROM home_market
    WHERE business_type IN ('GROCERY', 'CONVENIENCE') AND year(processed_date) IN (2024, 2025)
    GROUP BY ALL
)
SELECT channel, month,
       CAST(round(brand_sales, 0) AS DECIMAL(38,0)) AS brand_sales,
       CAST(round(market_sales, 0) AS DECIMAL(38,0)) AS market_sales,
       CASE WHEN market_sales = 0 OR market_sales IS NULL OR brand_sales IS NULL THEN NULL ELSE (CASE WHEN (CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT))))) < 0 THEN '-' ELSE '' END) || CAST(abs((CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT)))))) // 100 AS VARCHAR) || '.' || lpad(CAST(abs((CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT)))))) % 100 AS VARCHAR), 2, '0') || '%' END AS share
FROM brand JOIN market USING (month)
ORDER BY channel, month
