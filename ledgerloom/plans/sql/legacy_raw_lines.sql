-- Live legacy lines in cents with catalog names and buyer status from headers of 2020 onward.
WITH items AS (
  SELECT DISTINCT s.name AS sku, s.skuable_type, p.name
  FROM catalog_skus s JOIN catalog_products p ON s.skuable_type = 'Product' AND p.id = s.skuable_id
  UNION
  SELECT DISTINCT s.name, s.skuable_type, b.name
  FROM catalog_skus s JOIN catalog_bundles b ON s.skuable_type = 'Bundle' AND b.id = s.skuable_id
),
idx AS (SELECT sku, max(name) AS cname FROM items GROUP BY sku),
h AS (
  SELECT order_number, distributor_status, currency_code FROM ordermaster
  WHERE deleted = false AND bonus_period % 100 BETWEEN 1 AND 12 AND bonus_period >= 202001
)
SELECT l.id, l.order_number, l.order_line, l.kit_line, l.item_code AS sku,
       coalesce(idx.cname, l.item_name_1) AS product_name, l.quantity_ordered,
       CAST(l.price_1 * 100 AS DECIMAL(38, 2)) AS retail_amount_cents,
       CAST(l.sales_price * 100 AS DECIMAL(38, 2)) AS sales_price_cents,
       h.distributor_status, h.currency_code
FROM orderlines l LEFT JOIN idx ON idx.sku = l.item_code LEFT JOIN h ON h.order_number = l.order_number
WHERE l.deleted = false
