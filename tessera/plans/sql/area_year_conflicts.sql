-- Units with more than one distinct row for the same year.
SELECT area_code, year, count(*)::BIGINT AS row_count,
  count(DISTINCT (area_name, country_code, region, population, gdp, surface_area, life_expectancy, unemployment_rate, notes))::BIGINT AS distinct_versions
FROM area_stats GROUP BY area_code, year
HAVING count(DISTINCT (area_name, country_code, region, population, gdp, surface_area, life_expectancy, unemployment_rate, notes)) > 1
