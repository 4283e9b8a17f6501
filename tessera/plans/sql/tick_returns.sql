-- Tick-to-tick return per symbol in trade-time order.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1), p AS (SELECT tick_id, symbol, event_time, price FROM d WHERE price IS NOT NULL),
r AS (
  SELECT *, (CASE WHEN prev = 0 THEN CASE WHEN price > 0 THEN 'inf'::DOUBLE WHEN price < 0 THEN '-inf'::DOUBLE END
                  ELSE price / prev END) - 1 AS tick_return
  FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS prev FROM p)
)
SELECT tick_id, symbol, event_time, tick_return FROM r
