-- The warehouse as one run over every capture: latest versions, the five
-- dimensions, valid dimension keys, numbered fact versions, the accepted fact
-- and its current version per order. {currency_names} is a VALUES list of
-- ISO 4217 codes and names.
cp_latest AS (SELECT * FROM counterparty QUALIFY row_number() OVER (PARTITION BY counterparty_id ORDER BY checked_at DESC, row_seq DESC) = 1),
ad_latest AS (SELECT * FROM address QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY checked_at DESC, row_seq DESC) = 1),
st_latest AS (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY checked_at DESC, row_seq DESC) = 1),
dp_latest AS (SELECT * FROM department QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY checked_at DESC, row_seq DESC) = 1),
cu_latest AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY checked_at DESC, row_seq DESC) = 1),
de_latest AS (SELECT * FROM design QUALIFY row_number() OVER (PARTITION BY design_id ORDER BY checked_at DESC, row_seq DESC) = 1),
dim_counterparty AS (
  SELECT c.counterparty_id, c.counterparty_legal_name,
         a.address_line_1 AS counterparty_legal_address_line_1, a.address_line_2 AS counterparty_legal_address_line_2,
         a.district AS counterparty_legal_district, a.city AS counterparty_legal_city,
         a.postal_code AS counterparty_legal_postal_code, a.country AS counterparty_legal_country,
         a.phone AS counterparty_legal_phone_number
  FROM cp_latest c LEFT JOIN ad_latest a ON c.legal_address_id = a.address_id),
dim_staff AS (
  SELECT s.staff_id, s.first_name, s.last_name, d.department_name, coalesce(d.location, 'Undefined') AS location, s.email_address
  FROM st_latest s LEFT JOIN dp_latest d ON s.department_id = d.department_id),
iso_names(code, currency_name) AS (VALUES {currency_names}),
dim_currency AS (SELECT c.currency_id, c.currency_code, n.currency_name FROM cu_latest c LEFT JOIN iso_names n ON c.currency_code = n.code),
dim_design AS (SELECT design_id, design_name, file_location, file_name FROM de_latest),
dim_location AS (SELECT address_id AS location_id, address_line_1, address_line_2, district, city, postal_code, country, phone FROM ad_latest),
v_counterparty AS (SELECT counterparty_id FROM dim_counterparty WHERE counterparty_legal_name IS NOT NULL
  AND counterparty_legal_address_line_1 IS NOT NULL AND counterparty_legal_postal_code IS NOT NULL
  AND counterparty_legal_country IS NOT NULL AND counterparty_legal_phone_number IS NOT NULL),
v_staff AS (SELECT staff_id FROM dim_staff WHERE first_name IS NOT NULL AND last_name IS NOT NULL
  AND department_name IS NOT NULL AND location IS NOT NULL AND email_address IS NOT NULL),
v_currency AS (SELECT currency_id FROM dim_currency WHERE currency_code IS NOT NULL AND currency_name IS NOT NULL),
v_design AS (SELECT design_id FROM dim_design WHERE design_name IS NOT NULL AND file_location IS NOT NULL AND file_name IS NOT NULL),
v_location AS (SELECT location_id FROM dim_location WHERE address_line_1 IS NOT NULL AND city IS NOT NULL
  AND postal_code IS NOT NULL AND country IS NOT NULL AND phone IS NOT NULL),
versions AS (
  SELECT sales_order_id, created_at, last_updated, design_id, staff_id, counterparty_id, units_sold, unit_price,
         currency_id, agreed_delivery_date, agreed_payment_date, agreed_delivery_location_id,
         checked_at AS first_checked_at, row_seq AS first_row_seq
  FROM sales_order
  QUALIFY row_number() OVER (PARTITION BY sales_order_id, created_at, last_updated, design_id, staff_id, counterparty_id,
    units_sold, unit_price, currency_id, agreed_delivery_date, agreed_payment_date, agreed_delivery_location_id
    ORDER BY checked_at, row_seq) = 1),
numbered AS (SELECT *, row_number() OVER (ORDER BY first_checked_at, sales_order_id, first_row_seq) AS sales_record_id FROM versions),
judged AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(agreed_payment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(agreed_payment_date) AS DATE) END AS pay_d,
    CASE WHEN regexp_full_match(trim(agreed_delivery_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(agreed_delivery_date) AS DATE) END AS del_d
  FROM numbered),
accepted AS (
  SELECT * FROM judged
  WHERE sales_order_id IS NOT NULL AND created_at IS NOT NULL AND last_updated IS NOT NULL AND design_id IS NOT NULL
    AND staff_id IS NOT NULL AND counterparty_id IS NOT NULL AND units_sold IS NOT NULL AND unit_price IS NOT NULL
    AND currency_id IS NOT NULL AND agreed_delivery_location_id IS NOT NULL AND pay_d IS NOT NULL AND del_d IS NOT NULL
    AND CAST(created_at AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND CAST(last_updated AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND pay_d BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND del_d BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    AND staff_id IN (SELECT staff_id FROM v_staff)
    AND counterparty_id IN (SELECT counterparty_id FROM v_counterparty)
    AND currency_id IN (SELECT currency_id FROM v_currency)
    AND design_id IN (SELECT design_id FROM v_design)
    AND agreed_delivery_location_id IN (SELECT location_id FROM v_location)),
fact AS (
  SELECT sales_record_id::BIGINT AS sales_record_id, sales_order_id, CAST(created_at AS DATE) AS created_date,
         strftime(created_at, '%H:%M:%S.%f') AS created_time, CAST(last_updated AS DATE) AS last_updated_date,
         strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time, staff_id AS sales_staff_id, counterparty_id,
         units_sold, unit_price, currency_id, design_id, pay_d AS agreed_payment_date, del_d AS agreed_delivery_date,
         agreed_delivery_location_id
  FROM accepted),
fact_current AS (SELECT * FROM fact QUALIFY row_number() OVER (PARTITION BY sales_order_id
  ORDER BY last_updated_date DESC, last_updated_time DESC, sales_record_id DESC) = 1)
