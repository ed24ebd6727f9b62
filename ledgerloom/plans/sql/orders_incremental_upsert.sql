-- Final merged storefront order totals: latest live version of each order with its children.
WITH v AS (
  SELECT id, arg_max(deleted, (updated_at, synced_at)) AS deleted, max((updated_at, synced_at))[1] AS updated_at
  FROM store_orders GROUP BY id
),
t AS (SELECT DISTINCT ON (id) * FROM store_transactions WHERE status = 'success'),
pay AS (SELECT order_id, sum(CASE WHEN kind = 'sale' THEN amount * 100 END) AS inv, sum(CASE WHEN kind = 'refund' THEN amount * 100 END) AS ref FROM t GROUP BY order_id),
ln AS (SELECT order_id, sum((price * quantity - total_discount) * 100) AS sub FROM store_order_lines GROUP BY order_id)
SELECT v.id AS order_id, v.updated_at,
       CAST(coalesce(inv, 0) AS DECIMAL(38, 2)) AS order_invoice_amount_cents,
       CAST(coalesce(ref, 0) AS DECIMAL(38, 2)) AS order_refund_amount_cents,
       CAST(coalesce(inv, 0) - coalesce(ref, 0) AS DECIMAL(38, 2)) AS total_order_amount_cents,
       CAST(coalesce(sub, 0) AS DECIMAL(38, 2)) AS subtotal_amount_cents
FROM v LEFT JOIN pay ON pay.order_id = v.id LEFT JOIN ln ON ln.order_id = v.id
WHERE v.deleted = false
