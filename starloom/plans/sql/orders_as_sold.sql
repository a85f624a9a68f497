-- The history of a dimension row by its definition: a row for each check that
-- captured the key or the parent it had then, from the latest of both.
WITH {star},
staff_at AS (SELECT staff_id, checked_at FROM staff UNION
  SELECT s.staff_id, d.checked_at FROM department d JOIN staff s ON s.department_id = d.department_id),
staff_rows AS (
  SELECT a.staff_id, a.checked_at AS valid_from, s.department_id,
         d.department_name, coalesce(d.location, 'Undefined') AS location
  FROM staff_at a
  JOIN LATERAL (SELECT * FROM staff s WHERE s.staff_id = a.staff_id AND s.checked_at <= a.checked_at ORDER BY s.checked_at DESC, s.row_seq DESC LIMIT 1) s ON TRUE
  LEFT JOIN LATERAL (SELECT * FROM department d WHERE d.department_id = s.department_id AND d.checked_at <= a.checked_at ORDER BY d.checked_at DESC, d.row_seq DESC LIMIT 1) d ON TRUE),
buyer_at AS (SELECT counterparty_id, checked_at FROM counterparty UNION
  SELECT c.counterparty_id, a.checked_at FROM address a JOIN counterparty c ON c.legal_address_id = a.address_id),
buyer_rows AS (
  SELECT b.counterparty_id, b.checked_at AS valid_from, c.counterparty_legal_name, a.country AS counterparty_legal_country
  FROM buyer_at b
  JOIN LATERAL (SELECT * FROM counterparty c WHERE c.counterparty_id = b.counterparty_id AND c.checked_at <= b.checked_at ORDER BY c.checked_at DESC, c.row_seq DESC LIMIT 1) c ON TRUE
  LEFT JOIN LATERAL (SELECT * FROM address a WHERE a.address_id = c.legal_address_id AND a.checked_at <= b.checked_at ORDER BY a.checked_at DESC, a.row_seq DESC LIMIT 1) a ON TRUE),
orders AS (SELECT *, created_date + created_time::TIME AS moment FROM fact_current)
SELECT o.sales_order_id, o.created_date, o.sales_staff_id, s.department_name, s.location, o.counterparty_id,
       b.counterparty_legal_name, b.counterparty_legal_country, c.currency_code, o.units_sold, (o.units_sold * o.unit_price)::DECIMAL(38,2) AS revenue
FROM orders o JOIN dim_currency c USING (currency_id)
LEFT JOIN (SELECT o.sales_order_id, s.* FROM orders o JOIN staff_rows s ON s.staff_id = o.sales_staff_id
  QUALIFY row_number() OVER (PARTITION BY o.sales_order_id ORDER BY s.valid_from <= o.moment DESC, CASE WHEN s.valid_from <= o.moment THEN s.valid_from END DESC, s.valid_from) = 1) s USING (sales_order_id)
LEFT JOIN (SELECT o.sales_order_id, b.* FROM orders o JOIN buyer_rows b ON b.counterparty_id = o.counterparty_id
  QUALIFY row_number() OVER (PARTITION BY o.sales_order_id ORDER BY b.valid_from <= o.moment DESC, CASE WHEN b.valid_from <= o.moment THEN b.valid_from END DESC, b.valid_from) = 1) b USING (sales_order_id)
