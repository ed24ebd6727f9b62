-- Gift-card sales of any status on processed storefront orders.
WITH live_sf AS (SELECT * FROM store_orders WHERE deleted = false),
txn AS (SELECT DISTINCT ON (id) * FROM store_transactions),
pay AS (
  SELECT order_id,
         sum(CASE WHEN kind = 'sale' THEN amount * 100 END) AS inv,
         sum(CASE WHEN kind = 'refund' THEN amount * 100 END) AS ref
  FROM txn WHERE status = 'success' GROUP BY order_id
),
refs AS (
  SELECT trim(regexp_extract(coalesce(split(note, chr(10))[3], ''), '^[^:]*:(.*)$', 1)) AS r
  FROM live_sf WHERE note IS NOT NULL
),
lg_live AS (SELECT * FROM ordermaster WHERE deleted = false),
lg_rf AS (
  SELECT original_order, count(*) AS n, sum(total_invoice * 100) AS refund
  FROM lg_live WHERE order_source = 904 AND order_status IS NOT NULL AND order_status <> 9
  GROUP BY original_order
),
all_orders AS (
  SELECT o.id AS order_id, 'storefront' AS order_source, o.financial_status, o.fulfillment_status,
         CAST(coalesce(inv, 0) AS DECIMAL(38, 2)) AS order_invoice_amount_cents,
         CAST(coalesce(ref, 0) AS DECIMAL(38, 2)) AS order_refund_amount_cents,
         CAST(coalesce(inv, 0) - coalesce(ref, 0) AS DECIMAL(38, 2)) AS total_order_amount_cents,
         o.test, o.created_at, o.customer_id, NULL::DATE AS bonus_period
  FROM live_sf o LEFT JOIN pay ON pay.order_id = o.id
  UNION ALL
  SELECT s.order_number, 'legacy',
         CASE WHEN rf.n IS NOT NULL AND s.total_invoice * 100 - coalesce(rf.refund, 0) = 0 THEN 'refunded'
              WHEN rf.n IS NOT NULL AND s.total_invoice * 100 - coalesce(rf.refund, 0) > 0 THEN 'partially_refunded'
              ELSE 'paid' END,
         CASE WHEN s.order_status = 1 THEN 'unfulfilled' WHEN s.order_status = 9 THEN 'cancelled' END,
         CAST(s.total_invoice * 100 AS DECIMAL(38, 2)),
         CAST(coalesce(rf.refund, 0) AS DECIMAL(38, 2)),
         CAST(s.total_invoice * 100 - coalesce(rf.refund, 0) AS DECIMAL(38, 2)),
         NULL, NULL, NULL,
         CASE WHEN s.bonus_period % 100 BETWEEN 1 AND 12
              THEN make_date(CAST(s.bonus_period // 100 AS INTEGER), CAST(s.bonus_period % 100 AS INTEGER), 1) END
  FROM lg_live s LEFT JOIN lg_rf rf ON rf.original_order = s.order_number
  WHERE s.order_source <> 904
    AND CAST(s.order_number AS VARCHAR) NOT IN (SELECT r FROM refs WHERE r IS NOT NULL)
),
retired AS (SELECT * FROM all_orders),
mart AS (SELECT * FROM all_orders WHERE coalesce(test, false) = false),
processed AS (
  SELECT * FROM mart WHERE fulfillment_status IS NULL OR fulfillment_status NOT IN ('cancelled', 'unfulfilled')
),
lg_lines AS (SELECT * FROM orderlines WHERE deleted = false),
discount_candidates AS (
  SELECT 'storefront' AS order_source, id AS order_id, d.code AS order_discount_code,
         CAST(d.amount * 100 AS DECIMAL(38, 2)) AS discount_amount_cents
  FROM (SELECT id, unnest(discount_codes) AS d FROM store_orders)
  UNION ALL
  SELECT 'legacy', order_number, 'Discount', CAST(-sales_price * 100 AS DECIMAL(38, 2))
  FROM lg_lines WHERE item_code = 'Discount'
),
discounts AS (
  SELECT DISTINCT c.* FROM discount_candidates c
  JOIN mart m ON m.order_source = c.order_source AND m.order_id = c.order_id
  WHERE c.discount_amount_cents > 0
),
legacy_credits AS (
  SELECT order_number AS order_id, id AS order_line_id, CAST(-sales_price * 100 AS DECIMAL(38, 2)) AS credit_amount_cents
  FROM lg_lines
  WHERE item_code = 'HOSTCREDIT'
    AND order_number IN (SELECT order_id FROM processed WHERE order_source = 'legacy')
),
gift_cards AS (
  SELECT id AS transaction_id, order_id, status, CAST(amount * 100 AS DECIMAL(38, 2)) AS gift_card_amount_cents
  FROM txn
  WHERE gateway = 'gift_card' AND kind = 'sale'
    AND order_id IN (SELECT order_id FROM processed WHERE order_source = 'storefront')
)
SELECT transaction_id, order_id, status, gift_card_amount_cents FROM gift_cards
