-- Net legacy revenue per business month and financial status.
WITH live AS (SELECT * FROM ordermaster WHERE deleted = false),
rf AS (
  SELECT original_order, count(*) AS n, sum(total_invoice * 100) AS refund
  FROM live
  WHERE order_source = 904 AND order_status IS NOT NULL AND order_status <> 9
  GROUP BY original_order
),
j AS (
  SELECT CASE WHEN s.bonus_period % 100 BETWEEN 1 AND 12
              THEN make_date(CAST(s.bonus_period // 100 AS INTEGER), CAST(s.bonus_period % 100 AS INTEGER), 1) END AS bonus_period,
         s.total_invoice * 100 AS invoice,
         coalesce(rf.refund, 0) AS refund,
         s.total_invoice * 100 - coalesce(rf.refund, 0) AS net,
         rf.n IS NOT NULL AS refunded
  FROM live s LEFT JOIN rf ON rf.original_order = s.order_number
  WHERE s.order_source <> 904
)
SELECT bonus_period,
       CASE WHEN refunded AND net = 0 THEN 'refunded'
            WHEN refunded AND net > 0 THEN 'partially_refunded'
            ELSE 'paid' END AS financial_status,
       count(*) AS orders,
       CAST(sum(invoice) AS DECIMAL(38, 2)) AS invoice_cents,
       CAST(sum(refund) AS DECIMAL(38, 2)) AS refund_cents,
       CAST(sum(net) AS DECIMAL(38, 2)) AS net_cents
FROM j
GROUP BY ALL
