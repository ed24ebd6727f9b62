-- Share of storefront orders refunded within so many days, per buyer status; a product over earlier days.
WITH o AS (
  SELECT id, created_at,
         list_max(list_filter(list_transform(metafields, lambda m:
             CASE m.value WHEN 'Consumer Order' THEN 'C' WHEN 'Affiliate Order' THEN 'A'
                          WHEN 'Distributor Order' THEN 'D' END), lambda x: x IS NOT NULL)) AS distributor_status
  FROM store_orders WHERE deleted = false AND NOT coalesce(test, false)
),
r AS (SELECT order_id, min(created_at) AS refunded_at FROM store_transactions WHERE kind = 'refund' AND status = 'success' GROUP BY order_id),
d AS (
  SELECT distributor_status, refunded_at IS NOT NULL AS refunded,
         greatest(epoch_us(coalesce(refunded_at, (SELECT max(created_at) FROM store_transactions))) - epoch_us(created_at), 0)
           // 86400000000 AS day
  FROM o LEFT JOIN r ON r.order_id = o.id
),
g AS (
  SELECT s.distributor_status, s.day, count(*) AS at_risk, count(*) FILTER (d.refunded AND d.day = s.day) AS refunded
  FROM (SELECT DISTINCT distributor_status, day FROM d WHERE refunded) s
  JOIN d ON d.distributor_status IS NOT DISTINCT FROM s.distributor_status AND d.day >= s.day
  GROUP BY ALL
)
SELECT distributor_status, CAST(day AS INTEGER) AS day, at_risk, refunded,
       1 - product(1 - refunded / at_risk) OVER (PARTITION BY distributor_status ORDER BY day) AS refunded_share
FROM g
