WITH newest_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
        FROM brand_lines) WHERE rn = 1
), clean_lines AS (
    SELECT *, CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) AS sale_date
    FROM newest_lines
    WHERE regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
), seen AS (
    SELECT brand, store_id, date_trunc('month', sale_date) AS month,
           CAST(sum(sales_amount) AS DOUBLE) AS sales, CAST(sum(units) AS DOUBLE) AS units
    FROM clean_lines
    WHERE portfolio = 'FOODSNACKS_NL' AND year(sale_date) IN (2024, 2025) AND units > 0
      AND sales_amount IS NOT NULL AND store_id IS NOT NULL AND brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full')
    GROUP BY ALL HAVING sum(sales_amount) > 0
), centred AS (
    SELECT brand, store_id, ln(sales / units) - avg(ln(sales / units)) OVER store AS x,
           ln(units) - avg(ln(units)) OVER store AS y
    FROM seen WINDOW store AS (PARTITION BY brand, store_id)
), sums AS (
    SELECT brand, count(*) AS observations, count(DISTINCT store_id) AS stores,
           sum(x * x) AS xx, sum(x * y) AS xy, sum(y * y) AS yy
    FROM centred GROUP BY brand
)
SELECT brand, observations, stores, CASE WHEN xx >= 0.000001 THEN round(xy / xx, 6) END AS elasticity,
       CASE WHEN xx >= 0.000001 AND observations - stores >= 2
            THEN round(sqrt(greatest(yy - xy * xy / xx, 0) / (observations - stores - 1) / xx), 6) END AS std_error
FROM sums
