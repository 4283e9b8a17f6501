-- Per-symbol totals of the deduplicated feed.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1)
SELECT symbol, count(*)::BIGINT AS trade_count, sum(size) AS total_size, min(event_time) AS first_event,
  max(event_time) AS last_event, min(price) AS min_price, max(price) AS max_price
FROM d GROUP BY symbol
