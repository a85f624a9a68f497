WITH {star}
SELECT l.country, d.design_name, f.sales_staff_id, c.currency_code, count(*)::BIGINT AS orders, sum(f.units_sold)::BIGINT AS units,
       sum(f.units_sold * f.unit_price)::DECIMAL(38,2) AS revenue
FROM fact_current f JOIN dim_location l ON l.location_id = f.agreed_delivery_location_id
JOIN dim_design d USING (design_id) JOIN dim_currency c USING (currency_id)
GROUP BY ALL
