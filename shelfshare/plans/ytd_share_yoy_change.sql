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
    SELECT year(sale_date) AS year, category_full AS category, sum(sales_amount) AS brand_sales
    FROM tagged_lines WHERE category_full IS NOT NULL AND month(sale_date) BETWEEN 1 AND 8 AND year(sale_date) IN (2024, 2025)
    GROUP BY ALL
), market AS (
    SELECT year(processed_date) AS year, category, sum(sales) AS market_sales
    FROM home_market WHERE category IS NOT NULL AND month(processed_date) BETWEEN 1 AND 8 AND year(processed_date) IN (2024, 2025)
    GROUP BY ALL
), ytd AS (
    SELECT * FROM brand JOIN market USING (year, category)
)
SELECT p.category,
       CAST(p.brand_sales AS DECIMAL(38,2)) AS brand_sales_prev,
       CAST(c.brand_sales AS DECIMAL(38,2)) AS brand_sales_curr,
       CASE WHEN p.brand_sales = 0 OR p.brand_sales IS NULL THEN NULL ELSE CAST(c.brand_sales - p.brand_sales AS DOUBLE) / CAST(p.brand_sales AS DOUBLE) * 100 END AS brand_growth_pct,
       CASE WHEN p.market_sales = 0 OR p.market_sales IS NULL THEN NULL ELSE CAST(c.market_sales - p.market_sales AS DOUBLE) / CAST(p.market_sales AS DOUBLE) * 100 END AS market_growth_pct,
       CASE WHEN p.market_sales = 0 OR p.market_sales IS NULL THEN NULL ELSE CAST(p.brand_sales AS DOUBLE) / CAST(p.market_sales AS DOUBLE) * 100 END AS share_prev_pct,
       CASE WHEN c.market_sales = 0 OR c.market_sales IS NULL THEN NULL ELSE CAST(c.brand_sales AS DOUBLE) / CAST(c.market_sales AS DOUBLE) * 100 END AS share_curr_pct,
       CASE WHEN c.market_sales = 0 OR c.market_sales IS NULL THEN NULL ELSE CAST(c.brand_sales AS DOUBLE) / CAST(c.market_sales AS DOUBLE) * 100 END - CASE WHEN p.market_sales = 0 OR p.market_sales IS NULL THEN NULL ELSE CAST(p.brand_sales AS DOUBLE) / CAST(p.market_sales AS DOUBLE) * 100 END AS share_change_pts
FROM ytd p JOIN ytd c ON p.category = c.category AND p.year = 2024 AND c.year = 2025
