-- Final per-order refund totals of the payment stream (each transaction id once).
WITH t AS (SELECT DISTINCT ON (id) * FROM store_transactions WHERE kind = 'refund' AND status = 'success')
SELECT order_id, count(*) AS refunds, CAST(sum(amount * 100) AS DECIMAL(38, 2)) AS refund_cents, max(created_at) AS last_refund_at
FROM t GROUP BY order_id
