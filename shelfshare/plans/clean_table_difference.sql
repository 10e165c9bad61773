WITH old_lines AS (
    SELECT line_id, CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) AS sale_date, * EXCLUDE (line_id, datestr, rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
          FROM brand_lines WHERE ingested_at < TIMESTAMPTZ '2025-09-10 00:00:00+00')
    WHERE rn = 1 AND regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
), new_lines AS (
    SELECT line_id, CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) AS sale_date, * EXCLUDE (line_id, datestr, rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
          FROM brand_lines)
    WHERE rn = 1 AND regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
), compared AS (
    SELECT coalesce(o.line_id, n.line_id) AS line_id,
           CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           list_filter([
               CASE WHEN o.sale_date IS DISTINCT FROM n.sale_date THEN 'sale_date' END,
               CASE WHEN o.portfolio IS DISTINCT FROM n.portfolio THEN 'portfolio' END,
               CASE WHEN o.country_name IS DISTINCT FROM n.country_name THEN 'country_name' END,
               CASE WHEN o.city_id IS DISTINCT FROM n.city_id THEN 'city_id' END,
               CASE WHEN o.merchant_type IS DISTINCT FROM n.merchant_type THEN 'merchant_type' END,
               CASE WHEN o.merchant_segment IS DISTINCT FROM n.merchant_segment THEN 'merchant_segment' END,
               CASE WHEN o.brand IS DISTINCT FROM n.brand THEN 'brand' END,
               CASE WHEN o.item_name IS DISTINCT FROM n.item_name THEN 'item_name' END,
               CASE WHEN o.order_id IS DISTINCT FROM n.order_id THEN 'order_id' END,
               CASE WHEN o.store_id IS DISTINCT FROM n.store_id THEN 'store_id' END,
               CASE WHEN o.units IS DISTINCT FROM n.units THEN 'units' END,
               CASE WHEN o.sales_amount IS DISTINCT FROM n.sales_amount THEN 'sales_amount' END,
               CASE WHEN o.ingested_at IS DISTINCT FROM n.ingested_at THEN 'ingested_at' END
           ], lambda c: c IS NOT NULL) AS columns
    FROM old_lines o FULL JOIN new_lines n ON o.line_id = n.line_id
)
SELECT line_id, change, CASE WHEN change = 'changed' THEN columns END AS changed_columns
FROM compared WHERE change <> 'changed' OR len(columns) > 0
