-- SKU codes listed more than once, with distinct and missing targets.
SELECT s.name AS sku, count(*) AS rows,
       count(DISTINCT (s.skuable_type, s.skuable_id)) AS items,
       CAST(sum(CASE WHEN p.id IS NULL AND b.id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing
FROM catalog_skus s
LEFT JOIN catalog_products p ON s.skuable_type = 'Product' AND p.id = s.skuable_id
LEFT JOIN catalog_bundles b ON s.skuable_type = 'Bundle' AND b.id = s.skuable_id
GROUP BY s.name
HAVING count(*) > 1
