-- One row per live legacy sale with counted refunds (status not 9) netted.
WITH live AS (SELECT * FROM ordermaster WHERE deleted = false),
rf AS (
  SELECT original_order, count(*) AS n, sum(total_invoice * 100) AS refund
  FROM live
  WHERE order_source = 904 AND order_status IS NOT NULL AND order_status <> 9
  GROUP BY original_order
),
j AS (
  SELECT s.order_number, s.order_status, s.total_invoice,
         CASE WHEN rf.n IS NOT NULL THEN 904 ELSE s.order_source END AS order_source,
         rf.n IS NOT NULL AS refunded,
         CAST(coalesce(rf.refund, 0) AS DECIMAL(38, 2)) AS refund_invoice_cents,
         CAST(s.total_invoice * 100 - coalesce(rf.refund, 0) AS DECIMAL(38, 2)) AS total_order_amount_cents
  FROM live s LEFT JOIN rf ON rf.original_order = s.order_number
  WHERE s.order_source <> 904
)
SELECT order_number, order_source,
       CASE WHEN refunded AND total_order_amount_cents = 0 THEN 'refunded'
            WHEN refunded AND total_order_amount_cents > 0 THEN 'partially_refunded'
            ELSE 'paid' END AS financial_status,
       CASE WHEN order_status = 1 THEN 'unfulfilled' WHEN order_status = 9 THEN 'cancelled' END AS fulfillment_status,
       refund_invoice_cents, total_order_amount_cents,
       CASE WHEN order_source = 903 THEN ['Subscription_Order']
            WHEN order_source = 905 THEN ['Enrollment_Order']
            ELSE CAST([] AS VARCHAR[]) END AS order_tags,
       coalesce(order_source = 915, false) AS redeemed_pop_up_reward
FROM j
