-- Exact medians of the three measures.
SELECT median(population)::DOUBLE AS population_median, median(gdp)::DOUBLE AS gdp_median,
       median(surface_area)::DOUBLE AS surface_area_median FROM area_stats
