SELECT DISTINCT sales_order_id, created_at, last_updated, design_id, staff_id, counterparty_id, units_sold, unit_price,
       currency_id, agreed_delivery_date, agreed_payment_date, agreed_delivery_location_id
FROM sales_order WHERE last_updated >= TIMESTAMP '2020-01-01 00:00:00'
