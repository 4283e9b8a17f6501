-- Each row's share of its region's GDP, regions trimmed and compared without case.
SELECT seq, region, gdp,
  CASE WHEN region IS NOT NULL THEN
    (CASE WHEN t = 0 THEN CASE WHEN gdp > 0 THEN 'inf'::DOUBLE WHEN gdp < 0 THEN '-inf'::DOUBLE END ELSE gdp / t END)
  END AS regional_gdp_ratio
FROM (SELECT seq, lower(trim(region)) AS region, gdp, sum(gdp) OVER (PARTITION BY lower(trim(region))) AS t FROM area_stats)
