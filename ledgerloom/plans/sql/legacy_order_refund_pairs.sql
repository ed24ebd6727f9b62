-- Every live sale with each live refund header pointing at it; zero amounts when none.
WITH live AS (SELECT * FROM ordermaster WHERE deleted = false),
s AS (SELECT order_number FROM live WHERE order_source <> 904),
r AS (SELECT * FROM live WHERE order_source = 904)
SELECT s.order_number,
       r.order_number AS refund_order_number,
       r.order_status AS refund_status,
       CAST(coalesce(r.price_1 * 100, 0) AS DECIMAL(38, 2)) AS refund_retail_cents,
       CAST(coalesce(r.discount_amount * 100, 0) AS DECIMAL(38, 2)) AS refund_discount_cents,
       CAST(coalesce(r.sales_tax * 100, 0) AS DECIMAL(38, 2)) AS refund_tax_cents,
       CAST(coalesce(r.freight_amount * 100, 0) AS DECIMAL(38, 2)) AS refund_freight_cents,
       CAST(coalesce(r.total_invoice * 100, 0) AS DECIMAL(38, 2)) AS refund_invoice_cents
FROM s LEFT JOIN r ON r.original_order = s.order_number
