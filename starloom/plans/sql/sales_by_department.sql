WITH {star}
SELECT s.department_name, s.location, c.currency_code, count(*)::BIGINT AS orders,
       sum(f.units_sold)::BIGINT AS units, sum(f.units_sold * f.unit_price)::DECIMAL(38,2) AS revenue
FROM fact_current f
JOIN dim_staff s ON f.sales_staff_id = s.staff_id
JOIN dim_currency c ON f.currency_id = c.currency_id
GROUP BY ALL
