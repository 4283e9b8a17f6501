-- Per country: typed region against the listed region.
SELECT a.country_code, count(*)::BIGINT AS row_count,
  count(*) FILTER (WHERE a.region IS NULL)::BIGINT AS missing_region,
  count(*) FILTER (WHERE a.region = c.region)::BIGINT AS exact_match,
  count(*) FILTER (WHERE a.region <> c.region AND lower(trim(a.region)) = lower(trim(c.region)))::BIGINT AS spelling_variant,
  count(*) FILTER (WHERE lower(trim(a.region)) <> lower(trim(c.region)))::BIGINT AS mismatch,
  count(*) FILTER (WHERE a.region IS NOT NULL AND c.region IS NULL)::BIGINT AS unlisted
FROM area_stats a LEFT JOIN countries c ON a.country_code = c.country_code
GROUP BY a.country_code
