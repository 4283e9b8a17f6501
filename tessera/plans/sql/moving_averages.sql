-- 7- and 30-line mean of the close, full finite frames only.
WITH f AS (SELECT *, CASE WHEN isfinite(close_px) THEN close_px END AS fin FROM index_bars)
SELECT seq, index_name, trade_date,
       CASE WHEN index_name IS NOT NULL AND count(fin) OVER w7 = 7 THEN avg(fin) OVER w7 END AS "7_day_moving_avg",
       CASE WHEN index_name IS NOT NULL AND count(fin) OVER w30 = 30 THEN avg(fin) OVER w30 END AS "30_day_moving_avg"
FROM f
WINDOW w7 AS (PARTITION BY index_name ORDER BY seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY index_name ORDER BY seq ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
