-- Statistics rows with country name, listed region and income group.
SELECT a.seq, a.area_code, a.country_code, a.region, c.country_name, c.region AS listed_region, c.income_group
FROM area_stats a LEFT JOIN countries c ON a.country_code = c.country_code
