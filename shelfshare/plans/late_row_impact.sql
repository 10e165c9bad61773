WITH versions AS (
    SELECT DISTINCT line_id, ingested_at, datestr, sales_amount FROM brand_lines
    WHERE portfolio = 'FOODSNACKS_NL'
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) END AS d
    FROM versions
), v AS (
    SELECT *, CAST(date_trunc('month', d) AS DATE) AS month,
           make_timestamptz(year(date_trunc('month', d) + INTERVAL 1 MONTH),
                            month(date_trunc('month', d) + INTERVAL 1 MONTH), 8, 8, 0, 0, 'UTC') AS cut,
           lead(ingested_at) OVER (PARTITION BY line_id ORDER BY ingested_at) AS next_at,
           min(ingested_at) OVER (PARTITION BY line_id) AS first_at
    FROM dated
), flags AS (
    SELECT *, ingested_at <= cut AND (next_at IS NULL OR next_at > cut) AS at_cut,
           next_at IS NULL AS now
    FROM v WHERE d IS NOT NULL AND year(d) IN (2024, 2025)
)
SELECT month,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE at_cut), 0) AS DECIMAL(38,2)) AS sales_at_cutoff,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE now), 0) AS DECIMAL(38,2)) AS sales_now,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE now), 0)
            - coalesce(sum(sales_amount) FILTER (WHERE at_cut), 0) AS DECIMAL(38,2)) AS change,
       count(*) FILTER (WHERE now AND first_at > cut) AS late_lines
FROM flags WHERE at_cut OR now
GROUP BY month
