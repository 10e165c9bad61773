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
per_brand AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, category_full AS category, brand,
           sum(sales_amount) AS brand_sales
    FROM tagged_lines WHERE year(sale_date) IN (2024, 2025) AND category_full IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT month, category, sum(brand_sales) AS total FROM per_brand GROUP BY ALL
)
SELECT month, category, brand, CAST(brand_sales AS DECIMAL(38,2)) AS brand_sales,
       CASE WHEN total = 0 OR total IS NULL OR brand_sales IS NULL THEN NULL
            ELSE CAST(CAST(brand_sales AS DECIMAL(38,2)) AS DOUBLE) / CAST(CAST(total AS DECIMAL(38,2)) AS DOUBLE) * 100 END AS pct_of_category
FROM per_brand JOIN totals USING (month, category)
