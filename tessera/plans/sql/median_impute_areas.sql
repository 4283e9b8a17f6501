-- Nulls of the three measures replaced by each column's exact median.
SELECT seq, area_code, area_name, country_code, region, year,
  coalesce(population, (SELECT median(population) FROM area_stats)) AS population,
  coalesce(gdp, (SELECT median(gdp) FROM area_stats)) AS gdp,
  coalesce(surface_area, (SELECT median(surface_area) FROM area_stats)) AS surface_area,
  life_expectancy, unemployment_rate, notes
FROM area_stats
