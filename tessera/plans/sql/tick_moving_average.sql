-- Mean of the last 30 trade prices per symbol.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1), p AS (SELECT tick_id, symbol, event_time, price FROM d WHERE price IS NOT NULL)
SELECT tick_id, symbol, event_time,
  CASE WHEN count(price) OVER w = 30 THEN avg(price) OVER w END AS moving_avg_30
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY event_time, tick_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
