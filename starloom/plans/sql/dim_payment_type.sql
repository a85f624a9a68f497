SELECT payment_type_id, payment_type_name FROM payment_type
QUALIFY row_number() OVER (PARTITION BY payment_type_id ORDER BY checked_at DESC, row_seq DESC) = 1
