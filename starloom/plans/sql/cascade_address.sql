WITH {run_window}
SELECT * EXCLUDE (child_at, parent_at) FROM cp_rows
WHERE child_at <= TIMESTAMP '{lo}' AND parent_at > TIMESTAMP '{lo}'
