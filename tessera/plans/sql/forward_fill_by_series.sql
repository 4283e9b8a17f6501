-- Every column filled from the nearest earlier line of the same index; unnamed lines unchanged.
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
