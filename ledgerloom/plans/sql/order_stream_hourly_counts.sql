-- Final hourly counts of live non-test storefront orders and distinct buyers.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS window_start, count(*) AS orders, count(DISTINCT customer_id) AS buyers
FROM store_orders WHERE deleted = false AND coalesce(test, false) = false GROUP BY 1
