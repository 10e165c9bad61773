WITH newest_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
        FROM brand_lines) WHERE rn = 1
), clean_lines AS (
    SELECT *, CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) AS sale_date
    FROM newest_lines
    WHERE regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
), sold AS (
    SELECT DISTINCT brand, store_id, sale_date FROM clean_lines
    WHERE portfolio = 'FOODSNACKS_NL' AND store_id IS NOT NULL AND brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full')
), periods AS (
    SELECT CAST(e.period_end AS DATE) AS period_end, CAST(d.days AS INT) AS days
    FROM (SELECT unnest(generate_series(DATE '2024-01-07', DATE '2025-09-14', INTERVAL 7 DAY)) AS period_end) e
    CROSS JOIN (SELECT unnest([7, 28, 91, 364]) AS days) d
)
SELECT s.brand, p.period_end, p.days, count(DISTINCT s.store_id) AS stores
FROM periods p JOIN sold s ON s.sale_date BETWEEN p.period_end - (p.days - 1) AND p.period_end
GROUP BY ALL
