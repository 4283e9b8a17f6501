-- Ticks arriving more than 60 seconds after their trade time, per symbol and day.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1)
SELECT symbol, (DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER)) AS trade_date, count(*)::BIGINT AS tick_count,
  count(*) FILTER (WHERE (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 > 60)::BIGINT AS late_count,
  max((epoch_us(ingest_time) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM d GROUP BY ALL
