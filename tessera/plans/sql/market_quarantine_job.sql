WITH judged AS (
  SELECT seq, index_name, trade_date, open_px, high_px, low_px, close_px,
    CASE WHEN index_name IS NULL OR trade_date IS NULL THEN 'missing_key'
         WHEN open_px < 0 OR high_px < 0 OR low_px < 0 OR close_px < 0 THEN 'negative_price' END AS fault
  FROM index_bars
), sound AS (
  SELECT *, row_number() OVER (PARTITION BY index_name, trade_date ORDER BY seq DESC) AS age FROM judged WHERE fault IS NULL
), gaps AS (
  SELECT seq, index_name, trade_date,
    last_value(open_px IGNORE NULLS) OVER d AS o, last_value(high_px IGNORE NULLS) OVER d AS h,
    last_value(low_px IGNORE NULLS) OVER d AS l, last_value(close_px IGNORE NULLS) OVER d AS c
  FROM sound WHERE age = 1 WINDOW d AS (PARTITION BY index_name ORDER BY trade_date)
), released AS (
  SELECT seq, index_name, trade_date, c FROM gaps WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
), returns AS (
  SELECT *, CASE WHEN p1 = 0 THEN CASE WHEN c > 0 THEN 'inf'::DOUBLE END ELSE c / p1 END - 1 AS r1,
    CASE WHEN p5 = 0 THEN CASE WHEN c > 0 THEN 'inf'::DOUBLE END ELSE c / p5 END - 1 AS r5
  FROM (SELECT *, lag(c) OVER d AS p1, lag(c, 5) OVER d AS p5 FROM released WINDOW d AS (PARTITION BY index_name ORDER BY trade_date))
), measured AS (
  SELECT seq, r1, r5,
    CASE WHEN count(f) OVER w7 = 7 THEN stddev_samp(f) OVER w7 END AS v7,
    CASE WHEN count(f) OVER w30 = 30 THEN stddev_samp(f) OVER w30 END AS v30,
    CASE WHEN count(c) OVER w7 = 7 THEN avg(c) OVER w7 END AS a7,
    CASE WHEN count(c) OVER w30 = 30 THEN avg(c) OVER w30 END AS a30
  FROM (SELECT *, CASE WHEN isfinite(r1) THEN r1 END AS f FROM returns)
  WINDOW w7 AS (PARTITION BY index_name ORDER BY trade_date ROWS 6 PRECEDING),
         w30 AS (PARTITION BY index_name ORDER BY trade_date ROWS 29 PRECEDING)
)
SELECT j.seq, j.index_name, j.trade_date,
  CASE WHEN j.fault IS NOT NULL THEN j.fault WHEN g.seq IS NULL THEN 'superseded'
       WHEN m.seq IS NULL THEN 'incomplete' ELSE 'released' END AS status,
  r1 AS daily_return, r5 AS weekly_return, v7 AS "7_day_volatility", v30 AS "30_day_volatility",
  a7 AS "7_day_moving_avg", a30 AS "30_day_moving_avg"
FROM judged j LEFT JOIN gaps g ON j.seq = g.seq LEFT JOIN measured m ON j.seq = m.seq
