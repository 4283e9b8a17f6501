-- Validation report of the strict job.
WITH k AS (SELECT * FROM area_stats WHERE population IS NOT NULL AND gdp IS NOT NULL AND surface_area IS NOT NULL),
s AS (
  SELECT k.*, (CASE WHEN population = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / population END) AS gdp_per_capita, (CASE WHEN surface_area = 0 THEN CASE WHEN population > 0 THEN 'inf'::DOUBLE WHEN population < 0 THEN '-inf'::DOUBLE END ELSE population / surface_area END) AS population_density,
    CASE WHEN region IS NOT NULL THEN (CASE WHEN sum(gdp) OVER (PARTITION BY region) = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / sum(gdp) OVER (PARTITION BY region) END) END AS regional_gdp_ratio
  FROM k
), q AS (SELECT quantile_cont(gdp_per_capita, 0.99) AS c FROM s),
c AS (
  SELECT 1 AS position, 'missing' AS "check", count(*) FILTER (WHERE seq IS NULL OR area_code IS NULL OR area_name IS NULL OR country_code IS NULL OR region IS NULL OR year IS NULL
  OR population IS NULL OR gdp IS NULL OR surface_area IS NULL OR life_expectancy IS NULL OR unemployment_rate IS NULL
  OR notes IS NULL OR gdp_per_capita IS NULL OR population_density IS NULL OR regional_gdp_ratio IS NULL) AS v, 'Error: Missing values detected.' AS msg FROM s
  UNION ALL SELECT 2, 'negative_population', count(*) FILTER (WHERE population < 0), 'Error: Negative values found in population column.' FROM s
  UNION ALL SELECT 3, 'negative_gdp', count(*) FILTER (WHERE gdp < 0), 'Error: Negative values found in gdp column.' FROM s
  UNION ALL SELECT 4, 'negative_surface_area', count(*) FILTER (WHERE surface_area < 0), 'Error: Negative values found in surface_area column.' FROM s
  UNION ALL SELECT 5, 'upper_outliers', count(*) FILTER (WHERE gdp_per_capita > (SELECT c FROM q)), 'Warning: High outliers detected in GDP per capita.' FROM s
)
SELECT position::INTEGER AS position, "check", v::BIGINT AS violations, v = 0 AS passed, CASE WHEN v <> 0 THEN msg END AS message FROM c
