WITH kept AS (
  SELECT area_code, year, max_by(country_code, seq) AS country_code, max_by(population, seq) AS population,
    max_by(gdp, seq) AS gdp, max_by(surface_area, seq) AS surface_area
  FROM area_stats WHERE population >= 0 AND gdp >= 0 AND surface_area >= 0
  GROUP BY area_code, year
), sums AS (
  SELECT a.country_code, a.year, count(*) AS areas, sum(a.population) AS population, sum(a.gdp) AS gdp,
    sum(a.surface_area) AS surface_area, count(b.year) AS matched_areas,
    sum(CASE WHEN b.year IS NOT NULL THEN a.gdp END) AS g1, sum(b.gdp) AS g0,
    sum(CASE WHEN b.year IS NOT NULL THEN a.population END) AS p1, sum(b.population) AS p0
  FROM kept a LEFT JOIN kept b ON a.area_code = b.area_code AND a.country_code = b.country_code AND b.year = a.year - 1
  GROUP BY a.country_code, a.year
)
SELECT country_code, year, areas, population, gdp, surface_area,
  CASE WHEN population <> 0 THEN gdp / population WHEN gdp > 0 THEN 'inf'::DOUBLE END AS gdp_per_capita,
  CASE WHEN surface_area <> 0 THEN population / surface_area WHEN population > 0 THEN 'inf'::DOUBLE END AS population_density,
  matched_areas,
  CASE WHEN g0 <> 0 THEN g1 / g0 - 1 WHEN g1 > 0 THEN 'inf'::DOUBLE END AS gdp_growth,
  CASE WHEN p0 <> 0 THEN p1 / p0 - 1 WHEN p1 > 0 THEN 'inf'::DOUBLE END AS population_growth
FROM sums
