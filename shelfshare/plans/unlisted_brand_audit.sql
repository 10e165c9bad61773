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
SELECT brand, count(*) AS lines, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       coalesce(EXISTS (SELECT 1 FROM brand_rules r WHERE r.taxonomy = 'full'
                        AND r.match_kind = 'contains' AND contains(brand, r.brand_text)), false) AS pattern_match
FROM lines
WHERE year(sale_date) IN (2024, 2025)
  AND NOT coalesce(brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full'), false)
GROUP BY brand
