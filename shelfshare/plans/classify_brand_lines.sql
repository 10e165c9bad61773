WITH newest_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
        FROM brand_lines) WHERE rn = 1
), rule_hits AS (
    SELECT l.line_id, r.taxonomy,
           arg_min(CASE WHEN r.match_kind = 'contains' AND r.item_keyword IS NOT NULL
                             AND contains(lower(l.item_name), r.item_keyword)
                        THEN r.keyword_category ELSE r.category END,
                   CAST(r.priority AS BIGINT) * 1000000000 + r.rule_id) AS category
    FROM newest_lines l JOIN brand_rules r
      ON (r.match_kind = 'exact' AND l.brand = r.brand_text)
      OR (r.match_kind = 'contains' AND contains(l.brand, r.brand_text))
    GROUP BY l.line_id, r.taxonomy
)
SELECT l.line_id, hf.category AS category_full, hc.category AS category_core,
       coalesce(l.brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full'), false) AS in_full,
       coalesce(l.brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'core'), false) AS in_core,
       coalesce(l.merchant_type, 'UNKNOWN') AS channel,
       CASE WHEN contains(l.merchant_segment, 'SMB') THEN 'SMB' ELSE 'Enterprise' END AS segment
FROM newest_lines l
LEFT JOIN rule_hits hf ON hf.line_id = l.line_id AND hf.taxonomy = 'full'
LEFT JOIN rule_hits hc ON hc.line_id = l.line_id AND hc.taxonomy = 'core'
