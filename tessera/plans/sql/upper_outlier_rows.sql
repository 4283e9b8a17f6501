-- Rows with GDP per capita strictly above its exact 99th percentile.
WITH x AS (SELECT seq, area_code, year, (CASE WHEN population = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / population END) AS g FROM area_stats), c AS (SELECT quantile_cont(g, 0.99) AS cap FROM x)
SELECT seq, area_code, year, g AS gdp_per_capita, cap FROM x, c WHERE g > cap
