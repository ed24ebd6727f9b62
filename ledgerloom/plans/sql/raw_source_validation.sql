-- Rows read and orphaned rows per raw-table check (deleted flags ignored).
SELECT 'orderlines' AS table_name, 'orphan_line' AS check_name, count(*) AS rows_read,
       count(*) FILTER (WHERE order_number IS NULL OR order_number NOT IN (SELECT order_number FROM ordermaster WHERE order_number IS NOT NULL)) AS rows_failed
FROM orderlines
UNION ALL
SELECT 'ordermaster', 'orphan_refund', count(*),
       count(*) FILTER (WHERE order_source = 904 AND (original_order IS NULL OR original_order NOT IN (SELECT order_number FROM ordermaster WHERE order_source <> 904)))
FROM ordermaster
UNION ALL
SELECT 'store_order_lines', 'orphan_line', count(*),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM store_orders WHERE id IS NOT NULL))
FROM store_order_lines
UNION ALL
SELECT 'store_transactions', 'orphan_transaction', count(*),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM store_orders WHERE id IS NOT NULL))
FROM store_transactions
