-- Null count per column of the statistics table.
SELECT column_name, null_count::BIGINT AS null_count, (SELECT count(*) FROM area_stats)::BIGINT AS row_count
FROM (
  SELECT 'seq' AS column_name, count(*) FILTER (WHERE seq IS NULL) AS null_count FROM area_stats
  UNION ALL SELECT 'area_code', count(*) FILTER (WHERE area_code IS NULL) FROM area_stats
  UNION ALL SELECT 'area_name', count(*) FILTER (WHERE area_name IS NULL) FROM area_stats
  UNION ALL SELECT 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM area_stats
  UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM area_stats
  UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL) FROM area_stats
  UNION ALL SELECT 'population', count(*) FILTER (WHERE population IS NULL) FROM area_stats
  UNION ALL SELECT 'gdp', count(*) FILTER (WHERE gdp IS NULL) FROM area_stats
  UNION ALL SELECT 'surface_area', count(*) FILTER (WHERE surface_area IS NULL) FROM area_stats
  UNION ALL SELECT 'life_expectancy', count(*) FILTER (WHERE life_expectancy IS NULL) FROM area_stats
  UNION ALL SELECT 'unemployment_rate', count(*) FILTER (WHERE unemployment_rate IS NULL) FROM area_stats
  UNION ALL SELECT 'notes', count(*) FILTER (WHERE notes IS NULL) FROM area_stats
)
