-- Every version of each order in both systems with the time span in which it held.
WITH v AS (
  SELECT 'storefront' AS order_source, id AS order_id, updated_at AT TIME ZONE 'UTC' AS t, synced_at, 0 AS changed,
         financial_status AS status, CAST(NULL AS DECIMAL(38,2)) AS invoice_cents, deleted FROM store_orders
  UNION ALL
  SELECT 'storefront', id, updated_at AT TIME ZONE 'UTC', synced_at, 1, financial_status, NULL, deleted FROM store_order_changes
  UNION ALL
  SELECT 'legacy', order_number, last_update_time, NULL, 0, CAST(order_status AS VARCHAR), total_invoice * 100, deleted FROM ordermaster
  UNION ALL
  SELECT 'legacy', order_number, last_update_time, NULL, 1, CAST(order_status AS VARCHAR), total_invoice * 100, deleted FROM ordermaster_changes
),
one AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY order_source, order_id, t
    ORDER BY synced_at DESC NULLS LAST, changed DESC, status DESC NULLS LAST, invoice_cents DESC NULLS LAST, deleted DESC NULLS LAST) = 1
)
SELECT order_source, order_id, row_number() OVER w AS version, t AS valid_from, lead(t) OVER w AS valid_to,
       lead(order_source) OVER w IS NULL AS is_current, status, CAST(invoice_cents AS DECIMAL(38,2)) AS invoice_cents, deleted
FROM one
WINDOW w AS (PARTITION BY order_source, order_id ORDER BY t NULLS FIRST)
