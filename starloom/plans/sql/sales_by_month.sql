WITH {star}
SELECT year(f.created_date)::INTEGER AS year, month(f.created_date)::INTEGER AS month,
       rpad(monthname(f.created_date), 9, ' ') AS month_name, c.currency_code,
       count(*)::BIGINT AS orders, sum(f.units_sold)::BIGINT AS units,
       sum(f.units_sold * f.unit_price)::DECIMAL(38,2) AS revenue
FROM fact_current f JOIN dim_currency c ON f.currency_id = c.currency_id
GROUP BY ALL
