SELECT 'line_id' AS column_name, count(*) AS rows, count(*) - count(line_id) AS nulls, count(DISTINCT line_id) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'datestr' AS column_name, count(*) AS rows, count(*) - count(datestr) AS nulls, count(DISTINCT datestr) AS distinct_values, CAST(count(*) FILTER (WHERE datestr = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'portfolio' AS column_name, count(*) AS rows, count(*) - count(portfolio) AS nulls, count(DISTINCT portfolio) AS distinct_values, CAST(count(*) FILTER (WHERE portfolio = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'country_name' AS column_name, count(*) AS rows, count(*) - count(country_name) AS nulls, count(DISTINCT country_name) AS distinct_values, CAST(count(*) FILTER (WHERE country_name = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'city_id' AS column_name, count(*) AS rows, count(*) - count(city_id) AS nulls, count(DISTINCT city_id) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'merchant_type' AS column_name, count(*) AS rows, count(*) - count(merchant_type) AS nulls, count(DISTINCT merchant_type) AS distinct_values, CAST(count(*) FILTER (WHERE merchant_type = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'merchant_segment' AS column_name, count(*) AS rows, count(*) - count(merchant_segment) AS nulls, count(DISTINCT merchant_segment) AS distinct_values, CAST(count(*) FILTER (WHERE merchant_segment = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'brand' AS column_name, count(*) AS rows, count(*) - count(brand) AS nulls, count(DISTINCT brand) AS distinct_values, CAST(count(*) FILTER (WHERE brand = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'item_name' AS column_name, count(*) AS rows, count(*) - count(item_name) AS nulls, count(DISTINCT item_name) AS distinct_values, CAST(count(*) FILTER (WHERE item_name = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values, CAST(count(*) FILTER (WHERE order_id = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'store_id' AS column_name, count(*) AS rows, count(*) - count(store_id) AS nulls, count(DISTINCT store_id) AS distinct_values, CAST(count(*) FILTER (WHERE store_id = '') AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'units' AS column_name, count(*) AS rows, count(*) - count(units) AS nulls, count(DISTINCT units) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'sales_amount' AS column_name, count(*) AS rows, count(*) - count(sales_amount) AS nulls, count(DISTINCT sales_amount) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings FROM brand_lines
UNION ALL
SELECT 'ingested_at' AS column_name, count(*) AS rows, count(*) - count(ingested_at) AS nulls, count(DISTINCT ingested_at) AS distinct_values, CAST(0 AS BIGINT) AS empty_strings FROM brand_lines
