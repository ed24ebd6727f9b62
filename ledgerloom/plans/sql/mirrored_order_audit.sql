-- Storefront orders naming a legacy order on note line 3, and whether that legacy sale exists.
WITH o AS (SELECT *, split(note, chr(10))[3] AS l3 FROM store_orders WHERE deleted = false),
r AS (SELECT id AS order_id, trim(regexp_extract(l3, '^[^:]*:(.*)$', 1)) AS legacy_reference, test FROM o WHERE l3 LIKE '%:%'),
s AS (SELECT CAST(order_number AS VARCHAR) AS legacy_reference, total_invoice FROM ordermaster WHERE deleted = false AND order_source <> 904)
SELECT r.order_id, r.legacy_reference, s.total_invoice IS NOT NULL AS legacy_found,
       CAST(s.total_invoice * 100 AS DECIMAL(38, 2)) AS legacy_total_invoice_cents, r.test
FROM r LEFT JOIN s USING (legacy_reference) WHERE r.legacy_reference <> ''
