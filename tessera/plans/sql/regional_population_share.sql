-- Each row's share of its region's total population.
SELECT seq, region, population,
  CASE WHEN region IS NOT NULL THEN (CASE WHEN sum(population) OVER (PARTITION BY region) = 0 THEN CASE WHEN population > 0 THEN 'inf'::DOUBLE WHEN population < 0 THEN '-inf'::DOUBLE END ELSE population / sum(population) OVER (PARTITION BY region) END) END AS regional_population_ratio
FROM area_stats
