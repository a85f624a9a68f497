WITH {star}
SELECT * FROM dim_currency
