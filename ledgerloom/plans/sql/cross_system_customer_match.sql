-- Legacy accounts matched to live storefront customers by trimmed, lower-cased email.
WITH d AS (SELECT distributor_id, nullif(lower(trim(email_address)), '') AS email FROM distributors),
c AS (
  SELECT id AS customer_id, nullif(lower(trim(email)), '') AS email,
         trim(list_max(list_transform(list_filter(metafields, lambda m: m.key = 'LegacyID' AND m.value IS NOT NULL), lambda m: m.value))) AS legacy_id
  FROM store_customers WHERE deleted = false
)
SELECT d.distributor_id, c.customer_id, d.email, coalesce(c.legacy_id = CAST(d.distributor_id AS VARCHAR), false) AS id_agrees
FROM d JOIN c ON d.email = c.email
WHERE d.email IS NOT NULL
