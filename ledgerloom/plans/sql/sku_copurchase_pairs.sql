-- SKU pairs in at least 0.1% of multi-SKU baskets (and at least 2 baskets).
WITH o AS (SELECT id FROM store_orders WHERE deleted = false AND coalesce(test, false) = false),
b AS (SELECT DISTINCT order_id, sku FROM store_order_lines WHERE sku IS NOT NULL AND order_id IN (SELECT id FROM o)),
multi AS (SELECT order_id FROM b GROUP BY order_id HAVING count(*) >= 2),
nb AS (SELECT count(*) AS n FROM multi),
mb AS (SELECT * FROM b WHERE order_id IN (SELECT order_id FROM multi)),
pairs AS (
  SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders
  FROM mb x JOIN mb y ON x.order_id = y.order_id AND x.sku < y.sku
  GROUP BY 1, 2
)
SELECT sku_a, sku_b, orders, orders / nb.n AS support
FROM pairs, nb WHERE orders >= greatest(2, nb.n * 0.001)
