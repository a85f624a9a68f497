SELECT staff_id, first_name, last_name, department_id, email_address, created_at, last_updated
FROM staff WHERE checked_at <= TIMESTAMP '2024-06-30 00:00:00'
QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY checked_at DESC, row_seq DESC) = 1
