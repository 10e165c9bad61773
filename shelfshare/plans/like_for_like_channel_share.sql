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
rule_hits AS (
    SELECT l.line_id, r.taxonomy,
           arg_min(CASE WHEN r.match_kind = 'contains' AND r.item_keyword IS NOT NULL
                             AND contains(lower(l.item_name), r.item_keyword)
                        THEN r.keyword_category ELSE r.category END,
                   CAST(r.priority AS BIGINT) * 1000000000 + r.rule_id) AS category
    FROM clean_lines l JOIN brand_rules r
      ON (r.match_kind = 'exact' AND l.brand = r.brand_text)
      OR (r.match_kind = 'contains' AND contains(l.brand, r.brand_text))
    GROUP BY l.line_id, r.taxonomy
), tagged_lines AS (
    SELECT l.*,
           CASE WHEN l.brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full')
                THEN hf.category END AS category_full,
           CASE WHEN l.brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'core')
                THEN hc.category END AS category_core
    FROM lines l
    LEFT JOIN rule_hits hf ON hf.line_id = l.line_id AND hf.taxonomy = 'full'
    LEFT JOIN rule_hits hc ON hc.line_id = l.line_id AND hc.taxonomy = 'core'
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
    SELECT merchant_type AS channel, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(sales_amount) AS brand_sales
    FROM tagged_lines
    WHERE year(sale_date) IN (2024, 2025) AND category_full IS NOT NULL AND merchant_type IN ('GROCERY', 'CONVENIENCE')
    GROUP BY ALL
), market AS (
    SELECT business_type AS channel, CAST(date_trunc('month', processed_date) AS DATE) AS month, sum(sales) AS market_sales
    FROM home_market
    WHERE year(processed_date) IN (2024, 2025) AND category IS NOT NULL AND business_type IN ('GROCERY', 'CONVENIENCE')
    GROUP BY ALL
)
SELECT channel, month, CAST(brand_sales AS DECIMAL(38,2)) AS brand_sales,
       CAST(market_sales AS DECIMAL(38,2)) AS market_sales,
       CASE WHEN market_sales = 0 OR market_sales IS NULL OR brand_sales IS NULL THEN NULL ELSE (CASE WHEN (CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT))))) < 0 THEN '-' ELSE '' END) || CAST(abs((CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT)))))) // 100 AS VARCHAR) || '.' || lpad(CAST(abs((CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT)))))) % 100 AS VARCHAR), 2, '0') || '%' END AS share
FROM brand JOIN market USING (channel, month)
