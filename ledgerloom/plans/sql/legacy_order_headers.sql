-- Live legacy headers with money in cents, business month and assembled times.
WITH h AS (
  SELECT *,
         lpad(CAST(entry_time AS VARCHAR), 8, '0') AS et,
         lpad(CAST(post_time AS VARCHAR), 8, '0') AS pt
  FROM ordermaster
  WHERE deleted = false
)
SELECT order_number, original_order, order_source, order_status, distributor_id, distributor_status,
       CASE WHEN bonus_period % 100 BETWEEN 1 AND 12
            THEN make_date(CAST(bonus_period // 100 AS INTEGER), CAST(bonus_period % 100 AS INTEGER), 1) END AS bonus_period,
       CASE WHEN CAST(substr(et, 1, 2) AS INTEGER) < 24 AND CAST(substr(et, 3, 2) AS INTEGER) < 60
                 AND CAST(substr(et, 5, 2) AS INTEGER) < 60 AND length(et) = 8
            THEN make_timestamp(year(entry_date), month(entry_date), day(entry_date),
                                CAST(substr(et, 1, 2) AS INTEGER), CAST(substr(et, 3, 2) AS INTEGER),
                                CAST(substr(et, 5, 2) AS INTEGER)) END AS entered_at,
       CASE WHEN CAST(substr(pt, 1, 2) AS INTEGER) < 24 AND CAST(substr(pt, 3, 2) AS INTEGER) < 60
                 AND CAST(substr(pt, 5, 2) AS INTEGER) < 60 AND length(pt) = 8
            THEN make_timestamp(year(post_date), month(post_date), day(post_date),
                                CAST(substr(pt, 1, 2) AS INTEGER), CAST(substr(pt, 3, 2) AS INTEGER),
                                CAST(substr(pt, 5, 2) AS INTEGER)) END AS posted_at,
       CAST(price_1 * 100 AS DECIMAL(38, 2)) AS retail_amount_cents,
       CAST(price_2 * 100 AS DECIMAL(38, 2)) AS pv_qualifying_amount_cents,
       CAST(discount_amount * 100 AS DECIMAL(38, 2)) AS discount_amount_cents,
       CAST(sales_tax * 100 AS DECIMAL(38, 2)) AS sales_tax_cents,
       CAST(freight_amount * 100 AS DECIMAL(38, 2)) AS freight_amount_cents,
       CAST(total_invoice * 100 AS DECIMAL(38, 2)) AS total_invoice_cents
FROM h
