-- Every trade against the symbol's latest strictly earlier trade of the day on another venue.
WITH d AS (
  SELECT *, CAST(floor(epoch_us(event_time) / 86400000000) AS BIGINT) AS day FROM price_ticks
  WHERE venue IS NOT NULL AND price > 0 QUALIFY row_number() OVER (PARTITION BY tick_id) = 1
), pairs AS (
  SELECT t.tick_id, any_value(t.price) / arg_max(o.price, (o.event_time, o.tick_id)) - 1 AS premium
  FROM d t JOIN d o ON o.symbol = t.symbol AND o.day = t.day AND o.venue <> t.venue AND o.event_time < t.event_time
  GROUP BY t.tick_id
)
SELECT symbol, venue, count(*) AS trades, count(premium) AS compared_trades, avg(premium) AS mean_premium, avg(abs(premium)) AS mean_gap
FROM d LEFT JOIN pairs USING (tick_id) GROUP BY symbol, venue
