-- Null count per column of the raw export.
SELECT column_name, null_count::BIGINT AS null_count, (SELECT count(*) FROM index_bars)::BIGINT AS row_count
FROM (
  SELECT 'seq' AS column_name, count(*) FILTER (WHERE seq IS NULL) AS null_count FROM index_bars
  UNION ALL SELECT 'index_name', count(*) FILTER (WHERE index_name IS NULL) FROM index_bars
  UNION ALL SELECT 'trade_date', count(*) FILTER (WHERE trade_date IS NULL) FROM index_bars
  UNION ALL SELECT 'open_px', count(*) FILTER (WHERE open_px IS NULL) FROM index_bars
  UNION ALL SELECT 'high_px', count(*) FILTER (WHERE high_px IS NULL) FROM index_bars
  UNION ALL SELECT 'low_px', count(*) FILTER (WHERE low_px IS NULL) FROM index_bars
  UNION ALL SELECT 'close_px', count(*) FILTER (WHERE close_px IS NULL) FROM index_bars
  UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM index_bars
  UNION ALL SELECT 'turnover', count(*) FILTER (WHERE turnover IS NULL) FROM index_bars
  UNION ALL SELECT 'pe_ratio', count(*) FILTER (WHERE pe_ratio IS NULL) FROM index_bars
  UNION ALL SELECT 'pb_ratio', count(*) FILTER (WHERE pb_ratio IS NULL) FROM index_bars
  UNION ALL SELECT 'div_yield', count(*) FILTER (WHERE div_yield IS NULL) FROM index_bars
)
