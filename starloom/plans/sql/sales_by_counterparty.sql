WITH {star},
per AS (
  SELECT f.counterparty_id, c.currency_code, count(*)::BIGINT AS orders, sum(f.units_sold)::BIGINT AS units,
         sum(f.units_sold * f.unit_price)::DECIMAL(38,2) AS revenue
  FROM fact_current f JOIN dim_currency c ON f.currency_id = c.currency_id
  GROUP BY ALL)
SELECT p.counterparty_id, p.currency_code, d.counterparty_legal_name, p.orders, p.units, p.revenue,
       p.units::DOUBLE / sum(p.units) OVER (PARTITION BY p.currency_code)::DOUBLE AS share_of_units
FROM per p LEFT JOIN dim_counterparty d ON p.counterparty_id = d.counterparty_id
