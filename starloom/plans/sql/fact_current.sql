WITH {star}
SELECT * FROM fact_current
