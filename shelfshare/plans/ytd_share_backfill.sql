WITH runs AS (
    SELECT CAST(w AS DATE) AS as_of,
           make_timestamptz(year(w), month(w), day(w), 0, 0, 0, 'UTC') AS cut
    FROM generate_series(TIMESTAMP '2024-02-07', TIMESTAMP '2025-09-17', INTERVAL 7 DAY) AS t(w)
), pairs AS (
    SELECT DISTINCT brand, item_name FROM brand_lines
), pair_category AS (
    SELECT p.brand, p.item_name,
           arg_min(CASE WHEN r.match_kind = 'contains' AND r.item_keyword IS NOT NULL
                             AND contains(lower(p.item_name), r.item_keyword)
                        THEN r.keyword_category ELSE r.category END,
                   CAST(r.priority AS BIGINT) * 1000000000 + r.rule_id) AS category
    FROM pairs p JOIN brand_rules r
      ON r.taxonomy = 'full'
     AND ((r.match_kind = 'exact' AND p.brand = r.brand_text)
          OR (r.match_kind = 'contains' AND contains(p.brand, r.brand_text)))
    GROUP BY p.brand, p.item_name
), seen_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.as_of, l.*,
               row_number() OVER (PARTITION BY r.as_of, l.line_id ORDER BY l.ingested_at DESC) AS rn
        FROM runs r JOIN brand_lines l ON l.ingested_at < r.cut) WHERE rn = 1
), brand AS (
    SELECT s.as_of, c.category, year(CAST(try_strptime(s.datestr, '%Y-%m-%d') AS DATE)) AS year,
           sum(s.sales_amount) AS brand_sales
    FROM seen_lines s
    JOIN pair_category c ON c.brand = s.brand AND c.item_name IS NOT DISTINCT FROM s.item_name
    WHERE s.portfolio = 'FOODSNACKS_NL'
      AND regexp_full_match(s.datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(s.datestr, '%Y-%m-%d') IS NOT NULL
      AND s.brand IN (SELECT brand_text FROM brand_rules WHERE taxonomy = 'full')
      AND year(CAST(try_strptime(s.datestr, '%Y-%m-%d') AS DATE)) BETWEEN year(s.as_of) - 1 AND year(s.as_of)
      AND month(CAST(try_strptime(s.datestr, '%Y-%m-%d') AS DATE)) BETWEEN 1 AND month(s.as_of) - 1
    GROUP BY ALL
), seen_market AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.as_of, m.*,
               row_number() OVER (PARTITION BY r.as_of, m.processed_date, m.store_id, m.sub_category
                                  ORDER BY m.snapshot_at DESC, m.row_id DESC) AS rn
        FROM runs r JOIN market_daily m ON m.snapshot_at < r.cut) WHERE rn = 1
), market AS (
    SELECT s.as_of, c.category, year(s.processed_date) AS year, sum(s.sales) AS market_sales
    FROM seen_market s JOIN sub_category_map c ON c.sub_category = s.sub_category
    WHERE s.country_name = 'Northland'
      AND year(s.processed_date) BETWEEN year(s.as_of) - 1 AND year(s.as_of)
      AND month(s.processed_date) BETWEEN 1 AND month(s.as_of) - 1
    GROUP BY ALL
)
SELECT as_of, category,
       'Jan ' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') || ' - '
           || strftime(as_of - INTERVAL 1 MONTH, '%b') || ' ' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') AS time_period,
       CAST(brand_sales AS DECIMAL(38,2)) AS brand_sales,
       CAST(market_sales AS DECIMAL(38,2)) AS market_sales,
       CASE WHEN market_sales = 0 OR market_sales IS NULL OR brand_sales IS NULL THEN NULL ELSE (CASE WHEN (CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT))))) < 0 THEN '-' ELSE '' END) || CAST(abs((CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT)))))) // 100 AS VARCHAR) || '.' || lpad(CAST(abs((CASE WHEN (CAST(brand_sales * 100 AS HUGEINT) < 0) <> (CAST(market_sales * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((20000 * abs(CAST(brand_sales * 100 AS HUGEINT)) + abs(CAST(market_sales * 100 AS HUGEINT))) // (2 * abs(CAST(market_sales * 100 AS HUGEINT)))))) % 100 AS VARCHAR), 2, '0') || '%' END AS share
FROM brand JOIN market USING (as_of, category, year)
