-- Per-index counts of lines with gaps, negative prices and repeated dates.
SELECT index_name, count(*)::BIGINT AS line_count,
  count(*) FILTER (WHERE seq IS NULL OR index_name IS NULL OR trade_date IS NULL OR open_px IS NULL OR high_px IS NULL
     OR low_px IS NULL OR close_px IS NULL OR volume IS NULL OR turnover IS NULL OR pe_ratio IS NULL
     OR pb_ratio IS NULL OR div_yield IS NULL)::BIGINT AS lines_with_null,
  count(*) FILTER (WHERE open_px < 0 OR high_px < 0 OR low_px < 0 OR close_px < 0)::BIGINT AS negative_lines,
  (count(*) - count(DISTINCT coalesce(trade_date, chr(0))))::BIGINT AS duplicate_lines
FROM index_bars GROUP BY index_name
