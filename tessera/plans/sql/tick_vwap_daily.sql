-- Volume-weighted average price per symbol and day.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1)
SELECT symbol, trade_date,
  CASE WHEN s = 0 THEN CASE WHEN v > 0 THEN 'inf'::DOUBLE WHEN v < 0 THEN '-inf'::DOUBLE END ELSE v / s END AS vwap,
  s AS total_size, n AS trade_count
FROM (SELECT symbol, (DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER)) AS trade_date, sum(price * size) AS v, sum(size) AS s, count(*)::BIGINT AS n
      FROM d WHERE price IS NOT NULL AND size IS NOT NULL GROUP BY ALL)
