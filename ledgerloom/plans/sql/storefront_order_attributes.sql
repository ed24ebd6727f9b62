-- Per live storefront order: mapped tags, reward flag, buyer status, volume, attribution, note references.
WITH o AS (
  SELECT *,
         from_json(note_attributes, '[{"name":"VARCHAR","value":"VARCHAR"}]') AS na,
         split(note, chr(10)) AS note_lines
  FROM store_orders WHERE deleted = false
)
SELECT id AS order_id,
       list_sort(list_distinct(list_filter(list_transform(tags, lambda t:
           CASE t WHEN 'Subscription First Order' THEN 'Subscription_First_Order'
                  WHEN 'Subscription Recurring Order' THEN 'Subscription_Recurring_Order'
                  WHEN 'Enrollment Order' THEN 'Enrollment_Order' END), lambda x: x IS NOT NULL))) AS order_tag_type,
       coalesce(list_contains(tags, 'Pop-Up Code'), false) AS redeemed_pop_up_reward,
       list_max(list_filter(list_transform(metafields, lambda m:
           CASE m.value WHEN 'Consumer Order' THEN 'C' WHEN 'Affiliate Order' THEN 'A'
                        WHEN 'Distributor Order' THEN 'D' END), lambda x: x IS NOT NULL)) AS distributor_status,
       CAST(coalesce(round(TRY_CAST(trim(list_max(list_transform(list_filter(metafields, lambda m: m.key = 'pv_qualifying_amount' AND m.value IS NOT NULL), lambda m: m.value))) AS DECIMAL(38, 6)), 2) * 100, 0) AS DECIMAL(38, 2)) AS pv_qualifying_amount_cents,
       coalesce(list_max(list_transform(list_filter(na, lambda a: lower(a.name) = 'sponsorid' AND a.value IS NOT NULL), lambda a: a.value)), 'NONE') AS sponsor_id,
       coalesce(list_max(list_transform(list_filter(na, lambda a: lower(a.name) = 'partyid' AND a.value IS NOT NULL), lambda a: a.value)), 'NONE') AS party_id,
       coalesce(list_max(list_transform(list_filter(na, lambda a: lower(a.name) = 'hostid' AND a.value IS NOT NULL), lambda a: a.value)), 'NONE') AS host_id,
       CASE WHEN note IS NOT NULL THEN regexp_extract(coalesce(note_lines[2], ''), '^[^:]*:(.*)$', 1) END AS portal_reference,
       CASE WHEN note IS NOT NULL THEN regexp_extract(coalesce(note_lines[3], ''), '^[^:]*:(.*)$', 1) END AS legacy_reference
FROM o
