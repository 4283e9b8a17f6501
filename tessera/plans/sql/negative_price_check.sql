-- Lines with a negative value per price column, and the first such line.
SELECT 'open_px' AS column_name, count(*) FILTER (WHERE open_px < 0)::BIGINT AS negative_count, min(seq) FILTER (WHERE open_px < 0) AS first_seq FROM index_bars
UNION ALL SELECT 'high_px', count(*) FILTER (WHERE high_px < 0)::BIGINT, min(seq) FILTER (WHERE high_px < 0) FROM index_bars
UNION ALL SELECT 'low_px', count(*) FILTER (WHERE low_px < 0)::BIGINT, min(seq) FILTER (WHERE low_px < 0) FROM index_bars
UNION ALL SELECT 'close_px', count(*) FILTER (WHERE close_px < 0)::BIGINT, min(seq) FILTER (WHERE close_px < 0) FROM index_bars
