-- Storefront customers with their legacy account; storefront sponsor and status win.
WITH c AS (
  SELECT id,
         list_max(list_transform(list_filter(metafields, lambda m: m.key = 'LegacyID' AND m.value IS NOT NULL), lambda m: m.value)) AS legacy_id,
         list_max(list_transform(list_filter(metafields, lambda m: m.key = 'MentorID' AND m.value IS NOT NULL), lambda m: m.value)) AS mentor,
         list_max(list_transform(list_filter(metafields, lambda m: m.key = 'distributor_status' AND m.value IS NOT NULL), lambda m: m.value)) AS status,
         phone
  FROM store_customers WHERE deleted = false
),
c2 AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(legacy_id), '^[+-]?[0-9]{1,18}$') THEN CAST(trim(legacy_id) AS BIGINT) END AS ba,
         CASE WHEN regexp_matches(trim(mentor), '^[+-]?[0-9]{1,18}$') THEN CAST(trim(mentor) AS BIGINT) END AS sp
  FROM c
)
SELECT c2.id AS storefront_customer_id, c2.ba AS brand_ambassador_id, d.distributor_name, d.email_address,
       coalesce(c2.sp, d.sponsor_id) AS sponsor_id, coalesce(c2.status, d.distributor_status) AS distributor_status,
       c2.phone
FROM c2 LEFT JOIN distributors d ON d.distributor_id = c2.ba
