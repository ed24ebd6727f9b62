-- Storefront lines with the price waterfall; subscription-box members priced from their box.
WITH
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
SELECT * FROM sf_priced
