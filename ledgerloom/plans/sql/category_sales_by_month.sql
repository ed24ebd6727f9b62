-- Line revenue per catalog category and sub-category per month.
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
,
box_variants AS (
  SELECT DISTINCT v.id FROM (SELECT unnest(variants) AS v, tags FROM store_products WHERE deleted = false)
  WHERE list_contains(tags, 'LoyaltyBox')
),
spread AS (
  SELECT line_id, sum(al.amount) AS amount
  FROM (SELECT DISTINCT id AS line_id, order_id, unnest(discount_allocations) AS al FROM store_order_lines)
  JOIN (SELECT DISTINCT id AS order_id, a.index AS app_index
        FROM (SELECT id, unnest(discount_applications) AS a FROM store_orders)
        WHERE a.target_selection = 'explicit' AND a.target_type = 'line_item' AND a.allocation_method = 'across') x
    USING (order_id)
  WHERE al.discount_application_index = x.app_index
  GROUP BY line_id
),
sln AS (
  SELECT l.*, coalesce(l.variant_id IN (SELECT id FROM box_variants WHERE id IS NOT NULL), false) AS is_box FROM store_order_lines l
),
apps AS (
  SELECT id AS order_id, a.index AS app_index,
         ltrim(list_filter(string_split(a.title, '-'), lambda x: x <> '')[2]) AS box_sku
  FROM (SELECT id, unnest(discount_applications) AS a FROM store_orders)
),
box_lines AS (
  SELECT order_id, sku AS box_sku, id AS box_line_id,
         round(price * quantity, 0) AS bsub, round(pre_tax_price, 0) AS bpre
  FROM sln WHERE is_box
),
box_apps AS (
  SELECT a.order_id, a.app_index, b.box_line_id, b.bsub, b.bpre
  FROM apps a JOIN box_lines b ON a.order_id = b.order_id AND a.box_sku = b.box_sku
),
allocs AS (
  SELECT DISTINCT id AS line_id, order_id, al.discount_application_index AS app_index
  FROM (SELECT id, order_id, unnest(discount_allocations) AS al FROM sln)
),
lb AS (
  SELECT DISTINCT a.line_id, ba.box_line_id, ba.bsub, ba.bpre
  FROM allocs a JOIN box_apps ba ON ba.order_id = a.order_id AND ba.app_index = a.app_index
),
lbr AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY box_line_id) AS rn FROM lb),
mb AS (
  SELECT line_id, list_sort(list(box_line_id)) AS box_key,
         sum(CASE WHEN rn <= 2 THEN bsub END) AS bsub, sum(CASE WHEN rn <= 2 THEN bpre END) AS bpre
  FROM lbr GROUP BY line_id
),
mem AS (
  SELECT l.id, l.order_id, l.sku, l.quantity, CAST(l.price * 100 AS HUGEINT) AS p, mb.box_key,
         CAST(mb.bsub AS HUGEINT) AS bsub, CAST(mb.bpre AS HUGEINT) AS bpre
  FROM sln l JOIN mb ON mb.line_id = l.id WHERE NOT l.is_box
),
mem2 AS (SELECT *, sum(p) OVER (PARTITION BY order_id, box_key) AS tot FROM mem),
mem3 AS (
  SELECT id, order_id, sku, quantity, p,
         CASE WHEN tot > 0 THEN CAST((2 * p * bsub * 100 * 100 + tot) // (2 * tot) AS DECIMAL(38, 2)) / 100 ELSE 0 END AS sub,
         CASE WHEN tot > 0 THEN CAST((2 * p * bpre * 100 * 100 + tot) // (2 * tot) AS DECIMAL(38, 2)) / 100 ELSE 0 END AS pre
  FROM mem2
),
sf_priced AS (
  SELECT id AS order_line_id, order_id, sku, quantity,
         CAST(p AS DECIMAL(38, 2)) AS price_cents,
         CAST(p - sub AS DECIMAL(38, 2)) AS bundle_discount_cents,
         CAST(sub AS DECIMAL(38, 2)) AS subtotal_cents,
         CAST(pre AS DECIMAL(38, 2)) AS pre_tax_cents,
         CAST(round(sub - pre, 0) AS DECIMAL(38, 2)) AS order_discount_cents
  FROM mem3
  UNION ALL
  SELECT l.id, l.order_id, l.sku, l.quantity,
         CAST(l.price * 100 AS DECIMAL(38, 2)),
         CAST(bd AS DECIMAL(38, 2)),
         CAST(l.price * 100 * l.quantity - bd AS DECIMAL(38, 2)),
         CAST(l.pre_tax_price * 100 AS DECIMAL(38, 2)),
         CAST(round(l.price * 100 * l.quantity - bd - l.pre_tax_price * 100, 0) AS DECIMAL(38, 2))
  FROM (SELECT sln.*, coalesce(e.amount, 0) * 100 AS bd FROM sln LEFT JOIN spread e ON e.line_id = sln.id) l
  WHERE NOT l.is_box AND l.id NOT IN (SELECT line_id FROM mb)
)
,
items AS (
  SELECT DISTINCT s.name AS sku, s.skuable_type, p.name, p.price
  FROM catalog_skus s JOIN catalog_products p ON s.skuable_type = 'Product' AND p.id = s.skuable_id
  UNION
  SELECT DISTINCT s.name, s.skuable_type, b.name, b.price
  FROM catalog_skus s JOIN catalog_bundles b ON s.skuable_type = 'Bundle' AND b.id = s.skuable_id
),
idx AS (
  SELECT s.name AS sku, max(i.name) AS cname, max(coalesce(i.price, 0)) AS cprice, max(s.skuable_type) AS ctype
  FROM (SELECT DISTINCT name, skuable_type FROM catalog_skus) s
  LEFT JOIN items i ON i.sku = s.name AND i.skuable_type = s.skuable_type
  GROUP BY s.name
),
live AS (SELECT * FROM ordermaster WHERE deleted = false),
kind_orders AS (SELECT order_number, original_order FROM live WHERE order_source <> 904),
ln AS (
  SELECT l.*, k.original_order, coalesce(l.promo_id, '0') AS promo, idx.cprice, idx.cname,
         idx.ctype IS NOT NULL AS known,
         coalesce(l.flag_2 IN ('M', 'P'), false) AND idx.ctype IS NOT NULL AS is_header
  FROM orderlines l JOIN kind_orders k ON k.order_number = l.order_number
  LEFT JOIN idx ON idx.sku = l.item_code
  WHERE l.deleted = false
),
slot AS (
  SELECT order_number, order_line, promo,
         arg_min(item_code, id) AS hsku, min(id) AS hid,
         arg_min(price_1 * 100 * quantity_ordered, id) AS htotal
  FROM ln WHERE is_header GROUP BY ALL
),
comp AS (
  SELECT c.*, s.hsku, s.hid, s.htotal,
         CASE WHEN c.known THEN c.cprice * 100 * c.quantity_ordered END AS w
  FROM ln c JOIN slot s ON s.order_number = c.order_number AND s.order_line = c.order_line - c.kit_line AND s.promo = c.promo
  WHERE c.kit_line > 0 AND NOT c.is_header
),
den AS (SELECT order_number, hsku, promo, sum(coalesce(w, 0)) AS d FROM comp GROUP BY ALL),
alloc AS (
  SELECT c.order_number, c.original_order, c.id AS order_line_id, c.order_line, c.item_code AS sku, c.hsku AS header_sku,
         c.promo AS promo_id, false AS is_header, c.quantity_returned,
         CASE WHEN c.w IS NOT NULL AND d.d <> 0
              THEN CAST((2 * CAST(c.w AS HUGEINT) * 100 + CAST(d.d AS HUGEINT)) // (2 * CAST(d.d AS HUGEINT)) AS DECIMAL(38, 2)) / 100
              ELSE 0 END AS share,
         CASE WHEN c.hsku <> '0' AND c.w IS NOT NULL AND d.d <> 0
              THEN sign(c.htotal) * CAST((2 * abs(CAST(c.htotal AS HUGEINT)) * CAST(c.w AS HUGEINT) * 100 + CAST(d.d AS HUGEINT))
                                         // (2 * CAST(d.d AS HUGEINT)) AS DECIMAL(38, 2)) / 100
              ELSE 0 END AS allocated_revenue_cents
  FROM comp c JOIN den d ON d.order_number = c.order_number AND d.hsku = c.hsku AND d.promo = c.promo
  UNION ALL
  SELECT h.order_number, h.original_order, h.id, h.order_line, h.item_code, h.item_code, h.promo, true, h.quantity_returned,
         NULL,
         CASE WHEN h.item_code IN ('2836', '2744', '1835') THEN coalesce(d.d, h.price_1 * 100 * h.quantity_ordered)
              WHEN h.item_code = '0' THEN 0 END
  FROM ln h LEFT JOIN den d ON d.order_number = h.order_number AND d.hsku = h.item_code AND d.promo = h.promo
  WHERE h.is_header
)
, lg_priced0 AS (
  SELECT l.id AS order_line_id, l.order_number AS order_id, l.item_code AS sku, l.quantity_ordered,
         a.order_line_id IS NOT NULL AS is_comp, l.kit_line > 0 AS kitted,
         a.allocated_revenue_cents AS alloc, l.price_1 * 100 AS retail
  FROM ln l LEFT JOIN (SELECT * FROM alloc WHERE NOT is_header) a ON a.order_line_id = l.id
  WHERE l.item_code NOT IN ('Discount', 'HOSTCREDIT') AND l.flag_2 IS NOT NULL AND l.flag_2 NOT IN ('M', 'P')
),
lg_priced AS (
  SELECT order_line_id, order_id, sku, quantity_ordered,
         CASE WHEN is_comp THEN alloc WHEN kitted THEN NULL ELSE retail * quantity_ordered END AS subtotal_cents
  FROM lg_priced0
),
lines_all AS (
  SELECT 'storefront' AS order_source, order_id, sku, quantity, subtotal_cents FROM sf_priced
  UNION ALL
  SELECT 'legacy', order_id, sku, quantity_ordered, subtotal_cents FROM lg_priced
),
product_sales AS (
  SELECT l.order_source, m.order_month AS month, l.sku, CAST(sum(l.quantity) AS BIGINT) AS units, count(*) AS lines,
         CAST(coalesce(sum(l.subtotal_cents), 0) AS DECIMAL(38, 2)) AS subtotal_cents
  FROM lines_all l JOIN mart m ON m.order_source = l.order_source AND m.order_id = l.order_id
  GROUP BY ALL
)
, cats AS (
  SELECT s.name AS sku, max((p.category, p.sub_category)) AS c
  FROM catalog_skus s JOIN catalog_products p ON s.skuable_type = 'Product' AND p.id = s.skuable_id
  GROUP BY s.name
)
SELECT ps.month, cats.c[1] AS category, cats.c[2] AS sub_category, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(subtotal_cents) AS DECIMAL(38, 2)) AS subtotal_cents
FROM product_sales ps LEFT JOIN cats ON cats.sku = ps.sku GROUP BY ALL
