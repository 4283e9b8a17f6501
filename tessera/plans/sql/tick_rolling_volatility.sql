-- Sample standard deviation of the last 30 tick returns per symbol.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1), p AS (SELECT tick_id, symbol, event_time, price FROM d WHERE price IS NOT NULL),
r AS (
  SELECT *, (CASE WHEN prev = 0 THEN CASE WHEN price > 0 THEN 'inf'::DOUBLE WHEN price < 0 THEN '-inf'::DOUBLE END
                  ELSE price / prev END) - 1 AS tick_return
  FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS prev FROM p)
), f AS (SELECT *, CASE WHEN isfinite(tick_return) THEN tick_return END AS fr FROM r)
SELECT tick_id, symbol, event_time,
  CASE WHEN count(fr) OVER w = 30 THEN stddev_samp(fr) OVER w END AS volatility_30
FROM f WINDOW w AS (PARTITION BY symbol ORDER BY event_time, tick_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
