-- Records about customers deleted in the storefront, in every table that repeats their personal data.
WITH named AS (
  SELECT id, coalesce(deleted, false) AS gone,
         (SELECT max(m.value) FROM (SELECT unnest(metafields) AS m) WHERE m.key = 'LegacyID') AS legacy_id
  FROM store_customers
), accounts AS (
  SELECT try_cast(trim(legacy_id) AS BIGINT) AS distributor_id
  FROM named
  WHERE regexp_matches(trim(legacy_id), '^[+-]?[0-9]+$')
  GROUP BY 1
  HAVING bool_and(gone)
), gone AS (
  SELECT DISTINCT id FROM named WHERE gone
), records AS (
  SELECT 'store_customers' AS table_name, id AS record_id FROM named WHERE gone
  UNION ALL
  SELECT 'store_orders', id FROM store_orders WHERE customer_id IN (SELECT id FROM gone)
  UNION ALL
  SELECT 'store_order_changes', id FROM store_order_changes WHERE customer_id IN (SELECT id FROM gone)
  UNION ALL
  SELECT 'distributors', distributor_id FROM distributors WHERE distributor_id IN (SELECT distributor_id FROM accounts)
  UNION ALL
  SELECT 'ordermaster', order_number FROM ordermaster WHERE distributor_id IN (SELECT distributor_id FROM accounts)
  UNION ALL
  SELECT 'ordermaster_changes', order_number FROM ordermaster_changes
  WHERE distributor_id IN (SELECT distributor_id FROM accounts)
)
SELECT table_name, record_id, count(*) AS row_count
FROM records
GROUP BY ALL
