WITH versions AS (
  SELECT sales_order_id, last_updated, units_sold, checked_at AS fc, row_seq AS fr
  FROM sales_order
  QUALIFY row_number() OVER (PARTITION BY sales_order_id, created_at, last_updated, design_id, staff_id, counterparty_id,
    units_sold, unit_price, currency_id, agreed_delivery_date, agreed_payment_date, agreed_delivery_location_id
    ORDER BY checked_at, row_seq) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated, fc, fr) AS a,
            row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC, fc DESC, fr DESC) AS z,
            count(*) OVER (PARTITION BY sales_order_id) AS n
  FROM versions)
SELECT sales_order_id, max(n)::BIGINT AS versions,
       max(CASE WHEN a = 1 THEN last_updated END) AS first_updated,
       max(CASE WHEN z = 1 THEN last_updated END) AS last_updated,
       max(CASE WHEN a = 1 THEN units_sold END) AS first_units,
       max(CASE WHEN z = 1 THEN units_sold END) AS current_units
FROM ranked GROUP BY sales_order_id
