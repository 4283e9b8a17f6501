-- Rows with population, GDP and surface area all present.
SELECT * FROM area_stats WHERE population IS NOT NULL AND gdp IS NOT NULL AND surface_area IS NOT NULL
