-- Negative and zero counts of the three measures.
SELECT 'population' AS column_name, count(*) FILTER (WHERE population < 0)::BIGINT AS negative_count, count(*) FILTER (WHERE population = 0)::BIGINT AS zero_count FROM area_stats
UNION ALL SELECT 'gdp', count(*) FILTER (WHERE gdp < 0)::BIGINT, count(*) FILTER (WHERE gdp = 0)::BIGINT FROM area_stats
UNION ALL SELECT 'surface_area', count(*) FILTER (WHERE surface_area < 0)::BIGINT, count(*) FILTER (WHERE surface_area = 0)::BIGINT FROM area_stats
