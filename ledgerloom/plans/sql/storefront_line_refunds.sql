-- Refund line items of every storefront order in cents, linked to the refunded line.
WITH r AS (SELECT unnest(refunds) AS r FROM store_orders),
i AS (SELECT r.id AS refund_id, unnest(r.refund_line_items) AS i FROM r)
SELECT refund_id, i.order_line_id, l.order_id, l.sku, i.quantity, i.restock_type,
       CAST(i.subtotal * 100 AS DECIMAL(38, 2)) AS subtotal_refund_cents,
       CAST(i.total_tax * 100 AS DECIMAL(38, 2)) AS tax_refund_cents,
       CAST(i.subtotal * 100 * i.quantity AS DECIMAL(38, 2)) AS pre_tax_refund_cents
FROM i LEFT JOIN store_order_lines l ON l.id = i.order_line_id
