-- Orders waiting to be shipped at the end of each day: every day is compared with every open version.
WITH v AS (
  SELECT 'storefront' AS order_source, id AS order_id, updated_at AT TIME ZONE 'UTC' AS t, synced_at, changed,
         financial_status AS status, CAST(NULL AS DECIMAL(38,2)) AS invoice_cents, deleted,
         created_at AT TIME ZONE 'UTC' AS created,
         coalesce(deleted = false AND NOT coalesce(test, false) AND cancelled_at IS NULL
                  AND financial_status NOT IN ('refunded', 'voided')
                  AND fulfillment_status IS DISTINCT FROM 'fulfilled', false) AS is_open
  FROM (SELECT *, 0 AS changed FROM store_orders UNION ALL BY NAME SELECT *, 1 AS changed FROM store_order_changes)
  UNION ALL
  SELECT 'legacy', order_number, last_update_time, NULL, changed, CAST(order_status AS VARCHAR), total_invoice * 100, deleted,
         CAST(entry_date AS TIMESTAMP), coalesce(deleted = false AND order_source <> 904 AND order_status = 1, false)
  FROM (SELECT *, 0 AS changed FROM ordermaster UNION ALL BY NAME SELECT *, 1 AS changed FROM ordermaster_changes)
),
one AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY order_source, order_id, t
    ORDER BY synced_at DESC NULLS LAST, changed DESC, status DESC NULLS LAST, invoice_cents DESC NULLS LAST,
             deleted DESC NULLS LAST, created DESC, is_open DESC) = 1
),
h AS (
  SELECT order_source, is_open, t, first_value(created) OVER w AS created, row_number() OVER w AS version, lead(t) OVER w AS until
  FROM one WINDOW w AS (PARTITION BY order_source, order_id ORDER BY t NULLS FIRST)
),
days AS (
  SELECT order_source, unnest(generate_series(min(created)::DATE, max(coalesce(t, created))::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM h GROUP BY order_source
)
SELECT d.order_source, d.day, count(h.created) AS open_orders, min(h.created)::DATE AS oldest_created_on
FROM days d LEFT JOIN h ON h.order_source = d.order_source AND h.is_open AND h.created < d.day + 1
  AND (h.version = 1 OR h.t < d.day + 1) AND (h.until IS NULL OR h.until >= d.day + 1)
GROUP BY ALL
