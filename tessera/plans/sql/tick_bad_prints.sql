WITH ticks AS (
  SELECT DISTINCT tick_id, symbol, event_time, price FROM price_ticks
), beside AS (
  SELECT *,
    last_value(CASE WHEN price > 0 THEN price END IGNORE NULLS) OVER (
      PARTITION BY symbol ORDER BY event_time, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_price,
    first_value(CASE WHEN price > 0 THEN price END IGNORE NULLS) OVER (
      PARTITION BY symbol ORDER BY event_time, tick_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_price
  FROM ticks
)
SELECT tick_id, symbol, event_time, price, previous_price, next_price FROM beside
WHERE price <= 0
  OR (previous_price IS NOT NULL AND next_price IS NOT NULL
    AND (price > greatest(previous_price, next_price) * 1.1 OR price < least(previous_price, next_price) * 0.9))
