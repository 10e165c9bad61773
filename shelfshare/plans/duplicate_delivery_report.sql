WITH distinct_rows AS (
    SELECT line_id, ingested_at, count(*) AS copies
    FROM brand_lines
    GROUP BY line_id, datestr, portfolio, country_name, city_id, merchant_type, merchant_segment, brand, item_name, order_id, store_id, units, sales_amount, ingested_at
)
SELECT line_id, CAST(sum(copies) AS BIGINT) AS raw_rows, count(DISTINCT ingested_at) AS versions,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies,
       min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM distinct_rows
GROUP BY line_id
HAVING sum(copies) > 1
