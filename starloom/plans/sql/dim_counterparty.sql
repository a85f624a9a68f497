WITH {star}
SELECT * FROM dim_counterparty
