-- Exact 99th percentile of GDP per capita (linear interpolation).
SELECT count(x)::BIGINT AS value_count, quantile_cont(x, 0.99) AS p99
FROM (SELECT (CASE WHEN population = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / population END) AS x FROM area_stats)
