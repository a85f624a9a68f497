WITH {star},
revenue AS (
  SELECT f.sales_staff_id, sum(f.units_sold * f.unit_price)::DECIMAL(38,2) AS revenue
  FROM fact_current f JOIN dim_currency c ON f.currency_id = c.currency_id
  WHERE c.currency_code = 'GBP'
  GROUP BY f.sales_staff_id)
SELECT row_number() OVER (ORDER BY r.revenue DESC, r.sales_staff_id ASC)::INTEGER AS rank,
       r.sales_staff_id AS staff_id, s.first_name, s.last_name, r.revenue
FROM revenue r LEFT JOIN dim_staff s ON r.sales_staff_id = s.staff_id
QUALIFY rank <= 10
