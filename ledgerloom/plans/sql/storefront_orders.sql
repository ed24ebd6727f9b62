-- Storefront order totals rebuilt from transactions, lines and nested children, in cents.
WITH o AS (SELECT * FROM store_orders WHERE deleted = false),
t AS (SELECT DISTINCT ON (id) * FROM store_transactions),
pay AS (
  SELECT order_id,
         sum(CASE WHEN kind = 'sale' THEN amount * 100 END) AS inv,
         sum(CASE WHEN kind = 'refund' THEN amount * 100 END) AS ref
  FROM t WHERE status = 'success' GROUP BY order_id
),
ln AS (
  SELECT order_id,
         sum((price * quantity - total_discount) * 100) AS sub,
         sum(coalesce(list_sum(tax_lines), 0) * 100) AS tax
  FROM store_order_lines GROUP BY order_id
),
n AS (
  SELECT id AS order_id,
         coalesce(list_sum(list_transform(discount_codes, lambda d: d.amount)), 0) * 100 AS disc,
         coalesce(list_sum(list_transform(shipping_lines, lambda s: s.discounted_price)), 0) * 100 AS ship,
         coalesce(list_sum(list_transform(shipping_lines, lambda s: coalesce(list_sum(s.tax_lines), 0))), 0) * 100 AS ship_tax,
         flatten(list_transform(refunds, lambda r: r.refund_line_items)) AS items,
         list_filter(adjustments, lambda a: a.kind = 'shipping_refund') AS sr,
         list_filter(adjustments, lambda a: coalesce(a.kind = 'shipping_refund', false) = false) AS oa
  FROM o
)
SELECT n.order_id,
       CAST(coalesce(inv, 0) AS DECIMAL(38, 2)) AS order_invoice_amount_cents,
       CAST(coalesce(ref, 0) AS DECIMAL(38, 2)) AS order_refund_amount_cents,
       CAST(coalesce(inv, 0) - coalesce(ref, 0) AS DECIMAL(38, 2)) AS total_order_amount_cents,
       CAST(coalesce(sub, 0) AS DECIMAL(38, 2)) AS subtotal_amount_cents,
       CAST(coalesce(tax, 0) AS DECIMAL(38, 2)) AS sales_tax_amount_cents,
       CAST(disc AS DECIMAL(38, 2)) AS total_discount_amount_cents,
       CAST(ship AS DECIMAL(38, 2)) AS shipping_amount_cents,
       CAST(ship_tax AS DECIMAL(38, 2)) AS shipping_tax_amount_cents,
       CAST(abs(coalesce(list_sum(list_transform(items, lambda i: i.subtotal)), 0) * 100) AS DECIMAL(38, 2)) AS subtotal_refund_cents,
       CAST(abs(coalesce(list_sum(list_transform(items, lambda i: i.total_tax)), 0) * 100) AS DECIMAL(38, 2)) AS sales_tax_refund_cents,
       CAST(abs(coalesce(list_sum(list_transform(sr, lambda a: a.amount)), 0) * 100) AS DECIMAL(38, 2)) AS shipping_refund_cents,
       CAST(abs(coalesce(list_sum(list_transform(sr, lambda a: a.tax_amount)), 0) * 100) AS DECIMAL(38, 2)) AS shipping_tax_refund_cents,
       CAST(coalesce(list_sum(list_transform(oa, lambda a: a.amount)), 0) * 100 AS DECIMAL(38, 2)) AS order_adjustment_amount_cents,
       CAST(coalesce(list_sum(list_transform(oa, lambda a: a.tax_amount)), 0) * 100 AS DECIMAL(38, 2)) AS order_adjustment_tax_amount_cents
FROM n LEFT JOIN pay ON pay.order_id = n.order_id LEFT JOIN ln ON ln.order_id = n.order_id
