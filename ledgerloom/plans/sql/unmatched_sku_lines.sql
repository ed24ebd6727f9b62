-- Order lines whose SKU no catalog knows, per system and SKU.
WITH names AS (SELECT DISTINCT name AS sku FROM catalog_skus),
vs AS (SELECT v.sku FROM (SELECT unnest(variants) AS v FROM store_products) WHERE v.sku IS NOT NULL UNION SELECT sku FROM names)
SELECT 'legacy' AS order_source, item_code AS sku, count(*) AS line_count, CAST(sum(quantity_ordered) AS BIGINT) AS quantity
FROM orderlines WHERE deleted = false AND item_code NOT IN ('Discount', 'HOSTCREDIT') AND item_code NOT IN (SELECT sku FROM names)
GROUP BY 2
UNION ALL
SELECT 'storefront', sku, count(*), CAST(sum(quantity) AS BIGINT)
FROM store_order_lines WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM vs)
GROUP BY 2
