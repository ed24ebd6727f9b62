-- Live storefront products with legacy catalog id and sub-category from metafields.
SELECT id AS product_id, title AS product_title, product_type, status, created_at,
       list_max(list_transform(list_filter(metafields, lambda m: m.key = 'catalog_id' AND m.value IS NOT NULL), lambda m: m.value)) AS catalog_product_id,
       list_max(list_transform(list_filter(metafields, lambda m: m.key = 'product_sub_category' AND m.value IS NOT NULL), lambda m: m.value)) AS sub_category_name
FROM store_products WHERE deleted = false
