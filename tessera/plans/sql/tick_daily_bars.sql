-- Daily bars per symbol from deduplicated priced ticks.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1)
SELECT symbol, (DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER)) AS trade_date,
  arg_min(price, (event_time, tick_id)) AS open_px, max(price) AS high_px, min(price) AS low_px,
  arg_max(price, (event_time, tick_id)) AS close_px, sum(size) AS volume, count(*)::BIGINT AS trade_count
FROM d WHERE price IS NOT NULL GROUP BY ALL
