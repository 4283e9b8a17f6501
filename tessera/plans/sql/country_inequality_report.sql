-- Gini index over all pairs of units, and the share of GDP of the richest tenth of residents.
WITH u AS (
  SELECT area_code, year, country_code, population AS p, gdp AS g, gdp / population AS y
  FROM area_stats WHERE population > 0 AND gdp > 0
  QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY seq DESC) = 1
), pairs AS (
  SELECT a.country_code, a.year, sum(a.p * b.p * abs(a.y - b.y)) AS d
  FROM u a JOIN u b ON a.country_code = b.country_code AND a.year = b.year GROUP BY ALL
), tops AS (
  SELECT *, sum(p) OVER (PARTITION BY country_code, year) / 10
    - coalesce(sum(p) OVER (PARTITION BY country_code, year ORDER BY y DESC, area_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS room
  FROM u
)
SELECT country_code, year, count(*) AS areas, sum(p) AS population, sum(g) AS gdp, sum(g) / sum(p) AS gdp_per_capita,
  any_value(d) / (2 * sum(p) * sum(g)) AS gini, sum(greatest(least(room, p), 0) * y) / sum(g) AS top_tenth_share
FROM tops JOIN pairs USING (country_code, year) GROUP BY country_code, year
