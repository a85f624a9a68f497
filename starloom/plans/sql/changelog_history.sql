SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY checked_at, row_seq)::INTEGER AS version_rank
FROM (SELECT DISTINCT * FROM address)
