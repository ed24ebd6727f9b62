-- Live storefront customers with legacy ids, site handles, default address and consent.
WITH c AS (
  SELECT *, list_filter(addresses, lambda a: a.is_default = true)[1] AS d
  FROM store_customers WHERE deleted = false
)
SELECT id AS customer_id, email,
       list_max(list_transform(list_filter(metafields, lambda m: m.key = 'LegacyID' AND m.value IS NOT NULL), lambda m: m.value)) AS brand_ambassador_id,
       list_max(list_transform(list_filter(metafields, lambda m: m.key = 'MentorID' AND m.value IS NOT NULL), lambda m: m.value)) AS sponsor_id,
       list_max(list_transform(list_filter(metafields, lambda m: m.key = 'distributor_status' AND m.value IS NOT NULL), lambda m: m.value)) AS distributor_status,
       list_max(list_transform(tags, lambda t: nullif(regexp_extract(t, '(?i)site:\s*([^"]*)', 1), ''))) AS site,
       list_max(list_transform(tags, lambda t: nullif(regexp_extract(t, '(?i)partner_site:\s*([^"]*)', 1), ''))) AS partner_site,
       d.city AS city, d.province_code AS state,
       lower(email_marketing_consent_state) AS email_marketing_consent_state
FROM c
