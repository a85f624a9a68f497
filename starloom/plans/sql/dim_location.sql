WITH {star}
SELECT * FROM dim_location
