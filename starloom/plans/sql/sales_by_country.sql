WITH {star}
SELECT l.country, c.currency_code, count(*)::BIGINT AS orders, sum(f.units_sold)::BIGINT AS units,
       sum(f.units_sold * f.unit_price)::DECIMAL(38,2) AS revenue
FROM fact_current f
JOIN dim_location l ON f.agreed_delivery_location_id = l.location_id
JOIN dim_currency c ON f.currency_id = c.currency_id
GROUP BY l.country, c.currency_code
