WITH {star},
by_design AS (
  SELECT l.country, d.design_name, sum(f.units_sold)::BIGINT AS design_units
  FROM fact_current f
  JOIN dim_location l ON f.agreed_delivery_location_id = l.location_id
  JOIN dim_design d ON f.design_id = d.design_id
  WHERE l.country IS NOT NULL
  GROUP BY l.country, d.design_name),
by_country AS (
  SELECT country, sum(design_units)::BIGINT AS country_units,
         row_number() OVER (ORDER BY sum(design_units) DESC, country ASC) AS country_rank
  FROM by_design GROUP BY country)
SELECT c.country_rank::INTEGER AS country_rank, c.country, c.country_units,
       row_number() OVER (PARTITION BY d.country ORDER BY d.design_units DESC, d.design_name ASC)::INTEGER AS design_rank,
       d.design_name, d.design_units
FROM by_design d JOIN by_country c ON d.country = c.country
WHERE c.country_rank <= 5
QUALIFY design_rank <= 3
