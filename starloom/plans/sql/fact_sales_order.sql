SELECT DISTINCT sales_order_id, CAST(created_at AS DATE) AS created_date, strftime(created_at, '%H:%M:%S.%f') AS created_time,
       CAST(last_updated AS DATE) AS last_updated_date, strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time,
       staff_id AS sales_staff_id, counterparty_id, units_sold, unit_price, currency_id, design_id,
       agreed_payment_date, agreed_delivery_date, agreed_delivery_location_id
FROM sales_order
