-- Successful non-test storefront refund transactions, local time and business month.
WITH t AS (SELECT DISTINCT ON (id) * FROM store_transactions),
r AS (SELECT id AS order_id, unnest(refunds) AS r FROM store_orders),
rr AS (SELECT order_id, r.id AS refund_id, max(r.note) AS note, max(CAST(r.restock AS INTEGER)) = 1 AS restock FROM r GROUP BY ALL)
SELECT t.id AS transaction_id, t.order_id, t.refund_id,
       CAST(t.amount * 100 AS DECIMAL(38, 2)) AS refund_amount_cents,
       timezone('America/Boise', t.created_at) AS refunded_at,
       CAST(date_trunc('month', timezone('America/Boise', t.created_at)) AS DATE) AS bonus_period,
       rr.note, rr.restock
FROM t LEFT JOIN rr ON rr.order_id = t.order_id AND rr.refund_id = t.refund_id
WHERE t.kind = 'refund' AND t.status = 'success' AND coalesce(t.test, false) = false
