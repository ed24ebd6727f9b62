-- Refund events of both systems under the original order id.
WITH t AS (SELECT DISTINCT ON (id) * FROM store_transactions),
live AS (SELECT * FROM ordermaster WHERE deleted = false),
s AS (SELECT order_number FROM live WHERE order_source <> 904),
r AS (SELECT *, lpad(CAST(entry_time AS VARCHAR), 8, '0') AS et FROM live WHERE order_source = 904)
SELECT 'storefront' AS order_source, order_id, refund_id,
       CAST(amount * 100 AS DECIMAL(38, 2)) AS refund_amount_cents,
       timezone('America/Boise', created_at) AS refunded_at,
       CAST(date_trunc('month', timezone('America/Boise', created_at)) AS DATE) AS bonus_period
FROM t WHERE kind = 'refund' AND status = 'success' AND coalesce(test, false) = false
UNION ALL
SELECT 'legacy', s.order_number, r.order_number, CAST(r.total_invoice * 100 AS DECIMAL(38, 2)),
       CASE WHEN CAST(substr(et, 1, 2) AS INTEGER) < 24 AND CAST(substr(et, 3, 2) AS INTEGER) < 60
                 AND CAST(substr(et, 5, 2) AS INTEGER) < 60 AND length(et) = 8
            THEN make_timestamp(year(entry_date), month(entry_date), day(entry_date),
                                CAST(substr(et, 1, 2) AS INTEGER), CAST(substr(et, 3, 2) AS INTEGER),
                                CAST(substr(et, 5, 2) AS INTEGER)) END,
       CASE WHEN r.bonus_period % 100 BETWEEN 1 AND 12
            THEN make_date(CAST(r.bonus_period // 100 AS INTEGER), CAST(r.bonus_period % 100 AS INTEGER), 1) END
FROM s JOIN r ON r.original_order = s.order_number
WHERE r.order_status IS NOT NULL AND r.order_status NOT IN (1, 9)
