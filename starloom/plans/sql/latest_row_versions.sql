SELECT * FROM counterparty
QUALIFY row_number() OVER (PARTITION BY counterparty_id ORDER BY checked_at DESC, row_seq DESC) = 1
