WITH {star}
SELECT * FROM dim_design
