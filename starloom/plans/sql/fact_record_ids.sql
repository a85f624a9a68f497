WITH versions AS (
  SELECT sales_order_id, last_updated, checked_at AS first_checked_at, row_seq AS first_row_seq
  FROM sales_order
  QUALIFY row_number() OVER (PARTITION BY sales_order_id, created_at, last_updated, design_id, staff_id, counterparty_id,
    units_sold, unit_price, currency_id, agreed_delivery_date, agreed_payment_date, agreed_delivery_location_id
    ORDER BY checked_at, row_seq) = 1)
SELECT row_number() OVER (ORDER BY first_checked_at, sales_order_id, first_row_seq)::BIGINT AS sales_record_id,
       sales_order_id, last_updated, first_checked_at
FROM versions
