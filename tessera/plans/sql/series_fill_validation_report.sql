-- Checks of the per-index filled prices.
WITH f AS (
SELECT seq, index_name,
  CASE WHEN index_name IS NULL THEN trade_date ELSE last_value(trade_date IGNORE NULLS) OVER w END AS trade_date,
  CASE WHEN index_name IS NULL THEN open_px ELSE last_value(open_px IGNORE NULLS) OVER w END AS open_px,
  CASE WHEN index_name IS NULL THEN high_px ELSE last_value(high_px IGNORE NULLS) OVER w END AS high_px,
  CASE WHEN index_name IS NULL THEN low_px ELSE last_value(low_px IGNORE NULLS) OVER w END AS low_px,
  CASE WHEN index_name IS NULL THEN close_px ELSE last_value(close_px IGNORE NULLS) OVER w END AS close_px,
  CASE WHEN index_name IS NULL THEN volume ELSE last_value(volume IGNORE NULLS) OVER w END AS volume,
  CASE WHEN index_name IS NULL THEN turnover ELSE last_value(turnover IGNORE NULLS) OVER w END AS turnover,
  CASE WHEN index_name IS NULL THEN pe_ratio ELSE last_value(pe_ratio IGNORE NULLS) OVER w END AS pe_ratio,
  CASE WHEN index_name IS NULL THEN pb_ratio ELSE last_value(pb_ratio IGNORE NULLS) OVER w END AS pb_ratio,
  CASE WHEN index_name IS NULL THEN div_yield ELSE last_value(div_yield IGNORE NULLS) OVER w END AS div_yield
FROM index_bars
WINDOW w AS (PARTITION BY index_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c AS (
  SELECT 1 AS position, 'missing' AS "check",
         count(*) FILTER (WHERE index_name IS NULL OR trade_date IS NULL OR open_px IS NULL OR high_px IS NULL
           OR low_px IS NULL OR close_px IS NULL OR volume IS NULL OR turnover IS NULL OR pe_ratio IS NULL
           OR pb_ratio IS NULL OR div_yield IS NULL) AS violations,
         'Error: Missing values detected.' AS msg FROM f
  UNION ALL SELECT 2, 'negative_open_px', count(*) FILTER (WHERE open_px < 0), 'Error: Negative values found in Open column.' FROM f
  UNION ALL SELECT 3, 'negative_high_px', count(*) FILTER (WHERE high_px < 0), 'Error: Negative values found in High column.' FROM f
  UNION ALL SELECT 4, 'negative_low_px', count(*) FILTER (WHERE low_px < 0), 'Error: Negative values found in Low column.' FROM f
  UNION ALL SELECT 5, 'negative_close_px', count(*) FILTER (WHERE close_px < 0), 'Error: Negative values found in Close column.' FROM f
  UNION ALL SELECT 6, 'duplicate_key', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM f GROUP BY index_name, trade_date)),
         'Error: Duplicate dates detected in Index Name and Date combination.'
)
SELECT position::INTEGER AS position, "check", violations::BIGINT AS violations, violations = 0 AS passed,
       CASE WHEN violations <> 0 THEN msg END AS message
FROM c
