-- Missing prices filled from the symbol's previous priced tick.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1)
SELECT tick_id, symbol, event_time,
  last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY event_time, tick_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM d
