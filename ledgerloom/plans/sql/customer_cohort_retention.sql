-- Active customers per first-order cohort month and months since.
WITH live_sf AS (
  SELECT *, from_json(note_attributes, '[{"name":"VARCHAR","value":"VARCHAR"}]') AS na
  FROM store_orders WHERE deleted = false
),
txn AS (SELECT DISTINCT ON (id) * FROM store_transactions),
pay AS (
  SELECT order_id,
         sum(CASE WHEN kind = 'sale' THEN amount * 100 END) AS inv,
         sum(CASE WHEN kind = 'refund' THEN amount * 100 END) AS ref
  FROM txn WHERE status = 'success' GROUP BY order_id
),
sf_lines AS (
  SELECT order_id, sum((price * quantity - total_discount) * 100) AS sub,
         sum(coalesce(list_sum(tax_lines), 0) * 100) AS tax
  FROM store_order_lines GROUP BY order_id
),
refs AS (
  SELECT trim(regexp_extract(coalesce(split(note, chr(10))[3], ''), '^[^:]*:(.*)$', 1)) AS r
  FROM live_sf WHERE note IS NOT NULL
),
lg_live AS (SELECT * FROM ordermaster WHERE deleted = false),
lg_rf AS (
  SELECT original_order, count(*) AS n, sum(total_invoice * 100) AS refund, sum(price_2 * 100) AS refund_pv
  FROM lg_live WHERE order_source = 904 AND order_status IS NOT NULL AND order_status <> 9
  GROUP BY original_order
),
lg_net AS (
  SELECT s.*, rf.n IS NOT NULL AS refunded, coalesce(rf.refund, 0) AS refund_c, coalesce(rf.refund_pv, 0) AS refund_pv_c,
         CASE WHEN rf.n IS NOT NULL THEN 904 ELSE s.order_source END AS final_source,
         CASE WHEN s.bonus_period % 100 BETWEEN 1 AND 12
              THEN make_date(CAST(s.bonus_period // 100 AS INTEGER), CAST(s.bonus_period % 100 AS INTEGER), 1) END AS bp
  FROM lg_live s LEFT JOIN lg_rf rf ON rf.original_order = s.order_number
  WHERE s.order_source <> 904
),
all_orders AS (
  SELECT 'storefront' AS order_source, o.id AS order_id, o.financial_status, o.fulfillment_status,
         CAST(coalesce(inv, 0) AS DECIMAL(38, 2)) AS order_invoice_amount_cents,
         CAST(coalesce(ref, 0) AS DECIMAL(38, 2)) AS order_refund_amount_cents,
         CAST(coalesce(inv, 0) - coalesce(ref, 0) AS DECIMAL(38, 2)) AS total_order_amount_cents,
         o.test, o.created_at, o.customer_id, NULL::DATE AS bonus_period,
         CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS order_month,
         list_max(list_filter(list_transform(o.metafields, lambda m:
             CASE m.value WHEN 'Consumer Order' THEN 'C' WHEN 'Affiliate Order' THEN 'A'
                          WHEN 'Distributor Order' THEN 'D' END), lambda x: x IS NOT NULL)) AS buyer_status,
         o.shipping_address_province_code AS ship_state,
         CAST(coalesce(sf_lines.tax, 0) AS DECIMAL(38, 2)) AS sales_tax_cents,
         CAST(coalesce(list_sum(list_transform(o.shipping_lines, lambda s: coalesce(list_sum(s.tax_lines), 0))), 0) * 100 AS DECIMAL(38, 2)) AS shipping_tax_cents,
         coalesce(list_contains(o.tags, 'Pop-Up Code'), false) AS pop_up,
         coalesce(list_max(list_transform(list_filter(na, lambda a: lower(a.name) = 'partyid' AND a.value IS NOT NULL), lambda a: a.value)), 'NONE') AS party_id,
         coalesce(list_max(list_transform(list_filter(na, lambda a: lower(a.name) = 'hostid' AND a.value IS NOT NULL), lambda a: a.value)), 'NONE') AS host_id,
         coalesce(list_max(list_transform(list_filter(na, lambda a: lower(a.name) = 'sponsorid' AND a.value IS NOT NULL), lambda a: a.value)), 'NONE') AS sponsor_id,
         list_sort(list_distinct(list_filter(list_transform(o.tags, lambda t:
             CASE t WHEN 'Subscription First Order' THEN 'Subscription_First_Order'
                    WHEN 'Subscription Recurring Order' THEN 'Subscription_Recurring_Order'
                    WHEN 'Enrollment Order' THEN 'Enrollment_Order' END), lambda x: x IS NOT NULL))) AS tags,
         CAST(coalesce(round(TRY_CAST(trim(list_max(list_transform(list_filter(o.metafields, lambda m: m.key = 'pv_qualifying_amount' AND m.value IS NOT NULL), lambda m: m.value))) AS DECIMAL(38, 6)), 2) * 100, 0) AS DECIMAL(38, 2)) AS pv_cents,
         NULL::BIGINT AS distributor_id
  FROM live_sf o LEFT JOIN pay ON pay.order_id = o.id LEFT JOIN sf_lines ON sf_lines.order_id = o.id
  UNION ALL
  SELECT 'legacy', s.order_number,
         CASE WHEN refunded AND s.total_invoice * 100 - refund_c = 0 THEN 'refunded'
              WHEN refunded AND s.total_invoice * 100 - refund_c > 0 THEN 'partially_refunded'
              ELSE 'paid' END,
         CASE WHEN s.order_status = 1 THEN 'unfulfilled' WHEN s.order_status = 9 THEN 'cancelled' END,
         CAST(s.total_invoice * 100 AS DECIMAL(38, 2)),
         CAST(refund_c AS DECIMAL(38, 2)),
         CAST(s.total_invoice * 100 - refund_c AS DECIMAL(38, 2)),
         NULL, NULL, NULL, bp, bp,
         upper(trim(s.distributor_status)),
         s.ship_to_state,
         CAST(s.sales_tax * 100 AS DECIMAL(38, 2)),
         CAST(0 AS DECIMAL(38, 2)),
         coalesce(final_source = 915, false),
         NULL, NULL, NULL,
         CASE WHEN final_source = 903 THEN ['Subscription_Order'] WHEN final_source = 905 THEN ['Enrollment_Order'] ELSE CAST([] AS VARCHAR[]) END,
         NULL,
         s.distributor_id
  FROM lg_net s
  WHERE CAST(s.order_number AS VARCHAR) NOT IN (SELECT r FROM refs WHERE r IS NOT NULL)
),
mart AS (SELECT * FROM all_orders WHERE coalesce(test, false) = false),
store_mart AS (SELECT * FROM mart WHERE order_source = 'storefront'),
cust AS (
  SELECT id AS customer_id, email, phone,
         list_max(list_transform(list_filter(metafields, lambda m: m.key = 'LegacyID' AND m.value IS NOT NULL), lambda m: m.value)) AS legacy_id,
         list_max(list_transform(list_filter(metafields, lambda m: m.key = 'MentorID' AND m.value IS NOT NULL), lambda m: m.value)) AS mentor,
         list_max(list_transform(list_filter(metafields, lambda m: m.key = 'distributor_status' AND m.value IS NOT NULL), lambda m: m.value)) AS status,
         list_filter(addresses, lambda a: a.is_default = true)[1] AS d,
         lower(email_marketing_consent_state) AS consent
  FROM store_customers WHERE deleted = false
),
dist_mart AS (
  SELECT c.customer_id AS storefront_customer_id,
         CASE WHEN regexp_matches(trim(c.legacy_id), '^[+-]?[0-9]{1,18}$') THEN CAST(trim(c.legacy_id) AS BIGINT) END AS brand_ambassador_id,
         c.mentor, c.status
  FROM cust c
),
dist_full AS (
  SELECT m.storefront_customer_id, m.brand_ambassador_id,
         coalesce(CASE WHEN regexp_matches(trim(m.mentor), '^[+-]?[0-9]{1,18}$') THEN CAST(trim(m.mentor) AS BIGINT) END, d.sponsor_id) AS sponsor_id
  FROM dist_mart m LEFT JOIN distributors d ON d.distributor_id = m.brand_ambassador_id
)
, cm AS (SELECT DISTINCT customer_id, order_month AS month FROM store_mart WHERE customer_id IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY ALL)
SELECT f.cohort_month,
       CAST((year(cm.month) - year(f.cohort_month)) * 12 + month(cm.month) - month(f.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM cm JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
