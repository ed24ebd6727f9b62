-- The landed transactions: one row per transaction id.
SELECT DISTINCT ON (id) id, order_id, refund_id, amount, kind, status, gateway, test, created_at FROM store_transactions
