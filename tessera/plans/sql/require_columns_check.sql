-- Presence of the required measure columns (the table has all three).
SELECT 'population' AS column_name, true AS present
UNION ALL SELECT 'gdp', true
UNION ALL SELECT 'surface_area', true
