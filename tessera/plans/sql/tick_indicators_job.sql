-- The six market measures over daily bars built from the feed.
WITH d AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY tick_id) = 1), b AS (
  SELECT symbol, (DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER)) AS trade_date, arg_max(price, (event_time, tick_id)) AS close_px
  FROM d WHERE price IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, (CASE WHEN p1 = 0 THEN CASE WHEN close_px > 0 THEN 'inf'::DOUBLE WHEN close_px < 0 THEN '-inf'::DOUBLE END
                  ELSE close_px / p1 END) - 1 AS daily_return,
            (CASE WHEN p5 = 0 THEN CASE WHEN close_px > 0 THEN 'inf'::DOUBLE WHEN close_px < 0 THEN '-inf'::DOUBLE END
                  ELSE close_px / p5 END) - 1 AS weekly_return
  FROM (SELECT *, lag(close_px) OVER s AS p1, lag(close_px, 5) OVER s AS p5 FROM b
        WINDOW s AS (PARTITION BY symbol ORDER BY trade_date))
), g AS (
  SELECT *, CASE WHEN isfinite(daily_return) THEN daily_return END AS fr,
            CASE WHEN isfinite(close_px) THEN close_px END AS fc FROM r
)
SELECT symbol, trade_date, daily_return, weekly_return,
  CASE WHEN count(fr) OVER w7 = 7 THEN stddev_samp(fr) OVER w7 END AS "7_day_volatility",
  CASE WHEN count(fr) OVER w30 = 30 THEN stddev_samp(fr) OVER w30 END AS "30_day_volatility",
  CASE WHEN count(fc) OVER w7 = 7 THEN avg(fc) OVER w7 END AS "7_day_moving_avg",
  CASE WHEN count(fc) OVER w30 = 30 THEN avg(fc) OVER w30 END AS "30_day_moving_avg"
FROM g
WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
