-- Repairing job rows: medians, forward and backward fill, ratios, cap at p99, regional share.
WITH m AS (SELECT median(population) AS mp, median(gdp) AS mg, median(surface_area) AS ms FROM area_stats),
i AS (
  SELECT seq, area_code, area_name, country_code, region, year, coalesce(population, mp) AS population,
         coalesce(gdp, mg) AS gdp, coalesce(surface_area, ms) AS surface_area, life_expectancy, unemployment_rate, notes
  FROM area_stats, m
), f AS (
  SELECT seq,
    last_value(area_code IGNORE NULLS) OVER w AS area_code, last_value(area_name IGNORE NULLS) OVER w AS area_name,
    last_value(country_code IGNORE NULLS) OVER w AS country_code, last_value(region IGNORE NULLS) OVER w AS region,
    last_value(year IGNORE NULLS) OVER w AS year, last_value(population IGNORE NULLS) OVER w AS population,
    last_value(gdp IGNORE NULLS) OVER w AS gdp, last_value(surface_area IGNORE NULLS) OVER w AS surface_area,
    last_value(life_expectancy IGNORE NULLS) OVER w AS life_expectancy,
    last_value(unemployment_rate IGNORE NULLS) OVER w AS unemployment_rate, last_value(notes IGNORE NULLS) OVER w AS notes
  FROM i WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), b AS (
  SELECT seq,
    first_value(area_code IGNORE NULLS) OVER w AS area_code, first_value(area_name IGNORE NULLS) OVER w AS area_name,
    first_value(country_code IGNORE NULLS) OVER w AS country_code, first_value(region IGNORE NULLS) OVER w AS region,
    first_value(year IGNORE NULLS) OVER w AS year, first_value(population IGNORE NULLS) OVER w AS population,
    first_value(gdp IGNORE NULLS) OVER w AS gdp, first_value(surface_area IGNORE NULLS) OVER w AS surface_area,
    first_value(life_expectancy IGNORE NULLS) OVER w AS life_expectancy,
    first_value(unemployment_rate IGNORE NULLS) OVER w AS unemployment_rate, first_value(notes IGNORE NULLS) OVER w AS notes
  FROM f WINDOW w AS (ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), r AS (SELECT b.*, (CASE WHEN population = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / population END) AS gpc, (CASE WHEN surface_area = 0 THEN CASE WHEN population > 0 THEN 'inf'::DOUBLE WHEN population < 0 THEN '-inf'::DOUBLE END ELSE population / surface_area END) AS population_density FROM b),
cap AS (SELECT quantile_cont(gpc, 0.99) AS c FROM r),
s AS (
  SELECT seq, area_code, area_name, country_code, region, year, population, gdp, surface_area, life_expectancy,
    unemployment_rate, notes, CASE WHEN gpc > c THEN c ELSE gpc END AS gdp_per_capita, population_density,
    CASE WHEN region IS NOT NULL THEN (CASE WHEN sum(gdp) OVER (PARTITION BY region) = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / sum(gdp) OVER (PARTITION BY region) END) END AS regional_gdp_ratio
  FROM r, cap
)
SELECT * FROM s
