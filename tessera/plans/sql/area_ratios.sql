-- GDP per capita and population density per row (x/0 = +/-inf, 0/0 = null).
SELECT seq, area_code, year, (CASE WHEN population = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / population END) AS gdp_per_capita, (CASE WHEN surface_area = 0 THEN CASE WHEN population > 0 THEN 'inf'::DOUBLE WHEN population < 0 THEN '-inf'::DOUBLE END ELSE population / surface_area END) AS population_density FROM area_stats
