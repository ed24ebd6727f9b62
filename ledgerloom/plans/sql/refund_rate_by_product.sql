-- Share of sold storefront units that were refunded, per SKU.
WITH o AS (SELECT * FROM store_orders WHERE deleted = false AND coalesce(test, false) = false),
l AS (SELECT l.id, l.sku, l.quantity FROM store_order_lines l WHERE l.order_id IN (SELECT id FROM o)),
items AS (SELECT i.order_line_id, i.quantity FROM (SELECT unnest(r.refund_line_items) AS i FROM (SELECT unnest(refunds) AS r FROM o))),
refunded AS (SELECT l.sku, sum(items.quantity) AS q FROM items JOIN l ON l.id = items.order_line_id GROUP BY l.sku),
sold AS (SELECT sku, sum(quantity) AS units_sold FROM l GROUP BY sku)
SELECT sold.sku, CAST(units_sold AS BIGINT) AS units_sold, CAST(coalesce(q, 0) AS BIGINT) AS units_refunded,
       CAST(coalesce(q, 0) AS DOUBLE) / units_sold AS refund_rate
FROM sold LEFT JOIN refunded ON refunded.sku IS NOT DISTINCT FROM sold.sku
WHERE units_sold > 0
