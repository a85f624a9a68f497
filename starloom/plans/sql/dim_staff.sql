WITH {star}
SELECT * FROM dim_staff
