-- Transaction ids delivered more than once, and whether the copies are identical.
SELECT id AS transaction_id, any_value(order_id) AS order_id, any_value(amount) AS amount, count(*) AS copies,
       count(DISTINCT (id, order_id, refund_id, amount, kind, status, gateway, test, currency, created_at, processed_at)) = 1 AS identical
FROM store_transactions GROUP BY id HAVING count(*) > 1
