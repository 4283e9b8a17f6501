-- Checks of the daily bars built from the feed.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1), b AS (
  SELECT symbol, (DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER)) AS trade_date,
    arg_min(price, (event_time, tick_id)) AS open_px, max(price) AS high_px, min(price) AS low_px,
    arg_max(price, (event_time, tick_id)) AS close_px, sum(size) AS volume, count(*)::BIGINT AS trade_count
  FROM d WHERE price IS NOT NULL GROUP BY ALL
), c AS (
  SELECT 1 AS position, 'missing' AS "check", count(*) FILTER (WHERE symbol IS NULL OR trade_date IS NULL OR open_px IS NULL
    OR high_px IS NULL OR low_px IS NULL OR close_px IS NULL OR volume IS NULL OR trade_count IS NULL) AS v,
    'Error: Missing values detected.' AS msg FROM b
  UNION ALL SELECT 2, 'negative_open_px', count(*) FILTER (WHERE open_px < 0), 'Error: Negative values found in open_px column.' FROM b
  UNION ALL SELECT 3, 'negative_high_px', count(*) FILTER (WHERE high_px < 0), 'Error: Negative values found in high_px column.' FROM b
  UNION ALL SELECT 4, 'negative_low_px', count(*) FILTER (WHERE low_px < 0), 'Error: Negative values found in low_px column.' FROM b
  UNION ALL SELECT 5, 'negative_close_px', count(*) FILTER (WHERE close_px < 0), 'Error: Negative values found in close_px column.' FROM b
  UNION ALL SELECT 6, 'duplicate_key', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM b GROUP BY symbol, trade_date)),
    'Error: Duplicate bars detected.'
)
SELECT position::INTEGER AS position, "check", v::BIGINT AS violations, v = 0 AS passed, CASE WHEN v <> 0 THEN msg END AS message FROM c
