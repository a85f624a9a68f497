-- Latest versions as of the run end and the joined rows of the two denormalised
-- dimensions, with the capture time of the child and of its parent.
cp AS (SELECT * FROM counterparty WHERE checked_at <= TIMESTAMP '{hi}'
  QUALIFY row_number() OVER (PARTITION BY counterparty_id ORDER BY checked_at DESC, row_seq DESC) = 1),
ad AS (SELECT * FROM address WHERE checked_at <= TIMESTAMP '{hi}'
  QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY checked_at DESC, row_seq DESC) = 1),
st AS (SELECT * FROM staff WHERE checked_at <= TIMESTAMP '{hi}'
  QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY checked_at DESC, row_seq DESC) = 1),
dp AS (SELECT * FROM department WHERE checked_at <= TIMESTAMP '{hi}'
  QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY checked_at DESC, row_seq DESC) = 1),
cp_rows AS (
  SELECT c.checked_at AS child_at, a.checked_at AS parent_at, c.counterparty_id, c.counterparty_legal_name,
         a.address_line_1 AS counterparty_legal_address_line_1, a.address_line_2 AS counterparty_legal_address_line_2,
         a.district AS counterparty_legal_district, a.city AS counterparty_legal_city,
         a.postal_code AS counterparty_legal_postal_code, a.country AS counterparty_legal_country,
         a.phone AS counterparty_legal_phone_number
  FROM cp c LEFT JOIN ad a ON c.legal_address_id = a.address_id),
st_rows AS (
  SELECT s.checked_at AS child_at, d.checked_at AS parent_at, s.staff_id, s.first_name, s.last_name,
         d.department_name, coalesce(d.location, 'Undefined') AS location, s.email_address
  FROM st s LEFT JOIN dp d ON s.department_id = d.department_id)
