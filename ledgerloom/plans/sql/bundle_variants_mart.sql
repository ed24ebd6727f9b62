-- Bundle variants matched between the storefront and the legacy catalog by SKU.
WITH items AS (
  SELECT DISTINCT s.name AS sku, s.skuable_type, p.id AS item_id, p.name, p.price
  FROM catalog_skus s JOIN catalog_products p ON s.skuable_type = 'Product' AND p.id = s.skuable_id
  UNION
  SELECT DISTINCT s.name, s.skuable_type, b.id, b.name, b.price
  FROM catalog_skus s JOIN catalog_bundles b ON s.skuable_type = 'Bundle' AND b.id = s.skuable_id
),
prods AS (
  SELECT id AS product_id, title, tags,
         list_max(list_transform(list_filter(metafields, lambda m: m.key = 'catalog_id' AND m.value IS NOT NULL), lambda m: m.value)) AS catalog_id,
         variants
  FROM store_products WHERE deleted = false
),
vars AS (SELECT product_id, title, tags, catalog_id, unnest(variants) AS v FROM prods),
store_b AS (
  SELECT v.sku AS s_sku,
         CASE WHEN regexp_matches(trim(catalog_id), '^[+-]?[0-9]{1,18}$') THEN CAST(trim(catalog_id) AS BIGINT) END AS s_catalog_id,
         title AS s_title, v.id AS storefront_bundle_variant_id, t AS s_type
  FROM (SELECT *, unnest(CASE WHEN len(list_intersect(list_distinct(tags), ['Bundle_Fixed', 'Bundle_Custom', 'LoyaltyBox'])) = 0 THEN [NULL]
                          ELSE list_intersect(list_distinct(tags), ['Bundle_Fixed', 'Bundle_Custom', 'LoyaltyBox']) END) AS t FROM vars
        WHERE list_has_any(tags, ['Bundle', 'LoyaltyBox']))
),
bv AS (
  SELECT coalesce(i.sku, b.s_sku) AS sku, coalesce(i.item_id, b.s_catalog_id) AS catalog_id,
         coalesce(i.name, b.s_title) AS bundle_title, b.storefront_bundle_variant_id,
         coalesce(b.s_type, i.skuable_type) AS bundle_type,
         CASE WHEN i.item_id IS NOT NULL THEN 'legacy' ELSE 'storefront' END AS bundle_source
  FROM store_b b FULL JOIN items i ON b.s_sku = i.sku
  WHERE coalesce(b.s_type IN ('Bundle_Fixed', 'Bundle_Custom', 'LoyaltyBox'), false) OR coalesce(i.skuable_type = 'Bundle', false)
)
SELECT * FROM bv
