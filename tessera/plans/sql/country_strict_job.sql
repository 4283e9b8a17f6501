-- Strict job rows: incomplete rows dropped, ratios and regional GDP share added.
WITH k AS (SELECT * FROM area_stats WHERE population IS NOT NULL AND gdp IS NOT NULL AND surface_area IS NOT NULL),
s AS (
  SELECT k.*, (CASE WHEN population = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / population END) AS gdp_per_capita, (CASE WHEN surface_area = 0 THEN CASE WHEN population > 0 THEN 'inf'::DOUBLE WHEN population < 0 THEN '-inf'::DOUBLE END ELSE population / surface_area END) AS population_density,
    CASE WHEN region IS NOT NULL THEN (CASE WHEN sum(gdp) OVER (PARTITION BY region) = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / sum(gdp) OVER (PARTITION BY region) END) END AS regional_gdp_ratio
  FROM k
)
SELECT * FROM s
