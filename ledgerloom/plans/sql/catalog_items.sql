-- Products and bundles behind every catalog SKU row, one row per (sku, type, item).
SELECT DISTINCT s.name AS sku, s.skuable_type, p.id AS item_id, p.name, p.price, p.pv, p.category, p.sub_category
FROM catalog_skus s JOIN catalog_products p ON s.skuable_type = 'Product' AND p.id = s.skuable_id
UNION
SELECT DISTINCT s.name, s.skuable_type, b.id, b.name, b.price, b.pv, NULL, NULL
FROM catalog_skus s JOIN catalog_bundles b ON s.skuable_type = 'Bundle' AND b.id = s.skuable_id
