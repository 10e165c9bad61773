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
)
SELECT l.country_name, c.city_name,
       coalesce(l.merchant_type, 'UNKNOWN') AS channel,
       CASE WHEN contains(l.merchant_segment, 'SMB') THEN 'SMB' ELSE 'Enterprise' END AS segment,
       l.brand AS brand_name, l.category_full AS category,
       count(l.order_id) AS brand_orders, count(l.store_id) AS total_stores,
       count(l.store_id) AS total_store, CAST(sum(l.units) AS BIGINT) AS total_units_sold,
       CAST(sum(l.sales_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(date_trunc('month', l.sale_date) AS DATE) AS month
FROM tagged_lines l LEFT JOIN cities c ON c.city_id = l.city_id
WHERE l.sale_date >= DATE '2024-01-01' AND l.sale_date <= DATE '2025-09-01' - INTERVAL 1 DAY
  AND l.brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full')
GROUP BY ALL
ORDER BY month, 1, 2, 3, 4, 5, 6
