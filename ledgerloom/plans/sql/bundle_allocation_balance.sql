-- Per kit group: header value against the sum of its component allocations.
WITH items AS (
  SELECT DISTINCT s.name AS sku, s.skuable_type, p.name, p.price
  FROM catalog_skus s JOIN catalog_products p ON s.skuable_type = 'Product' AND p.id = s.skuable_id
  UNION
  SELECT DISTINCT s.name, s.skuable_type, b.name, b.price
  FROM catalog_skus s JOIN catalog_bundles b ON s.skuable_type = 'Bundle' AND b.id = s.skuable_id
),
idx AS (
  SELECT s.name AS sku, max(i.name) AS cname, max(coalesce(i.price, 0)) AS cprice, max(s.skuable_type) AS ctype
  FROM (SELECT DISTINCT name, skuable_type FROM catalog_skus) s
  LEFT JOIN items i ON i.sku = s.name AND i.skuable_type = s.skuable_type
  GROUP BY s.name
),
live AS (SELECT * FROM ordermaster WHERE deleted = false),
kind_orders AS (SELECT order_number, original_order FROM live WHERE order_source <> 904),
ln AS (
  SELECT l.*, k.original_order, coalesce(l.promo_id, '0') AS promo, idx.cprice, idx.cname,
         idx.ctype IS NOT NULL AS known,
         coalesce(l.flag_2 IN ('M', 'P'), false) AND idx.ctype IS NOT NULL AS is_header
  FROM orderlines l JOIN kind_orders k ON k.order_number = l.order_number
  LEFT JOIN idx ON idx.sku = l.item_code
  WHERE l.deleted = false
),
slot AS (
  SELECT order_number, order_line, promo,
         arg_min(item_code, id) AS hsku, min(id) AS hid,
         arg_min(price_1 * 100 * quantity_ordered, id) AS htotal
  FROM ln WHERE is_header GROUP BY ALL
),
comp AS (
  SELECT c.*, s.hsku, s.hid, s.htotal,
         CASE WHEN c.known THEN c.cprice * 100 * c.quantity_ordered END AS w
  FROM ln c JOIN slot s ON s.order_number = c.order_number AND s.order_line = c.order_line - c.kit_line AND s.promo = c.promo
  WHERE c.kit_line > 0 AND NOT c.is_header
),
den AS (SELECT order_number, hsku, promo, sum(coalesce(w, 0)) AS d FROM comp GROUP BY ALL),
alloc AS (
  SELECT c.order_number, c.original_order, c.id AS order_line_id, c.order_line, c.item_code AS sku, c.hsku AS header_sku,
         c.promo AS promo_id, false AS is_header, c.quantity_returned,
         CASE WHEN c.w IS NOT NULL AND d.d <> 0
              THEN CAST((2 * CAST(c.w AS HUGEINT) * 100 + CAST(d.d AS HUGEINT)) // (2 * CAST(d.d AS HUGEINT)) AS DECIMAL(38, 2)) / 100
              ELSE 0 END AS share,
         CASE WHEN c.hsku <> '0' AND c.w IS NOT NULL AND d.d <> 0
              THEN sign(c.htotal) * CAST((2 * abs(CAST(c.htotal AS HUGEINT)) * CAST(c.w AS HUGEINT) * 100 + CAST(d.d AS HUGEINT))
                                         // (2 * CAST(d.d AS HUGEINT)) AS DECIMAL(38, 2)) / 100
              ELSE 0 END AS allocated_revenue_cents
  FROM comp c JOIN den d ON d.order_number = c.order_number AND d.hsku = c.hsku AND d.promo = c.promo
  UNION ALL
  SELECT h.order_number, h.original_order, h.id, h.order_line, h.item_code, h.item_code, h.promo, true, h.quantity_returned,
         NULL,
         CASE WHEN h.item_code IN ('2836', '2744', '1835') THEN coalesce(d.d, h.price_1 * 100 * h.quantity_ordered)
              WHEN h.item_code = '0' THEN 0 END
  FROM ln h LEFT JOIN den d ON d.order_number = h.order_number AND d.hsku = h.item_code AND d.promo = h.promo
  WHERE h.is_header
)
, hdr AS (
  SELECT order_number, item_code AS header_sku, promo AS promo_id, count(*) AS headers,
         first(price_1 * quantity_ordered * 100 ORDER BY order_line, id) AS header_total_cents
  FROM ln WHERE is_header GROUP BY ALL
),
grp AS (
  SELECT order_number, header_sku, promo_id, count(*) AS components,
         coalesce(sum(allocated_revenue_cents), 0) AS allocated_cents
  FROM alloc WHERE NOT is_header GROUP BY ALL
)
SELECT g.order_number, g.header_sku, g.promo_id,
       CAST(h.header_total_cents AS DECIMAL(38, 2)) AS header_total_cents,
       CAST(g.allocated_cents AS DECIMAL(38, 2)) AS allocated_cents,
       g.components, h.headers,
       coalesce(h.headers = 1 AND abs(h.header_total_cents - g.allocated_cents) <= 0.005 * g.components, false) AS balanced
FROM grp g JOIN hdr h ON h.order_number = g.order_number AND h.header_sku = g.header_sku AND h.promo_id = g.promo_id
