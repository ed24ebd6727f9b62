-- Orders without a successful payment an hour after they were placed.
SELECT id AS order_id, customer_id, created_at
FROM store_orders o
WHERE deleted = false AND NOT coalesce(test, false) AND cancelled_at IS NULL
  AND created_at + INTERVAL 1 HOUR <= (SELECT max(created_at) FROM store_transactions)
  AND NOT EXISTS (
    SELECT 1 FROM store_transactions t
    WHERE t.order_id = o.id AND t.kind IN ('sale', 'capture') AND t.status = 'success'
      AND t.created_at <= o.created_at + INTERVAL 1 HOUR)
