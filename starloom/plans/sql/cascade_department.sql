WITH {run_window}
SELECT * EXCLUDE (child_at, parent_at) FROM st_rows
WHERE child_at <= TIMESTAMP '{lo}' AND parent_at > TIMESTAMP '{lo}'
