-- Groups of lines equal in every column but seq.
SELECT area_code, year, count(*)::BIGINT AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM area_stats
GROUP BY area_code, area_name, country_code, region, year, population, gdp, surface_area,
         life_expectancy, unemployment_rate, notes
HAVING count(*) >= 2
