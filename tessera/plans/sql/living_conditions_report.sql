WITH kept AS (
  SELECT * FROM area_stats WHERE population > 0
  QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY seq DESC) = 1
), placed AS (
  SELECT a.year, c.region, c.income_group, a.population, a.life_expectancy AS l, a.unemployment_rate AS u
  FROM kept a LEFT JOIN countries c ON a.country_code = c.country_code
)
SELECT CASE WHEN grouping(income_group) = 0 THEN 'income_group' WHEN grouping(region) = 0 THEN 'region' ELSE 'year' END AS level,
  year, region, income_group, count(*) AS areas, sum(population) AS population,
  sum(l * population) / sum(CASE WHEN l IS NOT NULL THEN population END) AS life_expectancy,
  sum(u * population) / sum(CASE WHEN u IS NOT NULL THEN population END) AS unemployment_rate
FROM placed
GROUP BY GROUPING SETS ((year, region, income_group), (year, region), (year))
