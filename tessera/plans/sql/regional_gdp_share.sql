-- Each row's share of its region's total GDP.
SELECT seq, region, gdp,
  CASE WHEN region IS NOT NULL THEN (CASE WHEN sum(gdp) OVER (PARTITION BY region) = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / sum(gdp) OVER (PARTITION BY region) END) END AS regional_gdp_ratio
FROM area_stats
