-- GDP per capita capped at its exact 99th percentile.
WITH x AS (SELECT seq, (CASE WHEN population = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / population END) AS g FROM area_stats), c AS (SELECT quantile_cont(g, 0.99) AS cap FROM x)
SELECT seq, CASE WHEN g > cap THEN cap ELSE g END AS gdp_per_capita FROM x, c
