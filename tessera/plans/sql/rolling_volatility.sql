-- 7- and 30-line sample standard deviation of daily returns, full finite frames only.
WITH r AS (
  SELECT seq, index_name, trade_date,
         CASE WHEN index_name IS NOT NULL THEN
           (CASE WHEN prev = 0 THEN CASE WHEN close_px > 0 THEN 'inf'::DOUBLE WHEN close_px < 0 THEN '-inf'::DOUBLE END
                 ELSE close_px / prev END) - 1
         END AS ret
  FROM (SELECT *, lag(close_px) OVER (PARTITION BY index_name ORDER BY seq) AS prev FROM index_bars)
), f AS (
  SELECT *, CASE WHEN isfinite(ret) THEN ret END AS fin FROM r
)
SELECT seq, index_name, trade_date,
       CASE WHEN index_name IS NOT NULL AND count(fin) OVER w7 = 7 THEN stddev_samp(fin) OVER w7 END AS "7_day_volatility",
       CASE WHEN index_name IS NOT NULL AND count(fin) OVER w30 = 30 THEN stddev_samp(fin) OVER w30 END AS "30_day_volatility"
FROM f
WINDOW w7 AS (PARTITION BY index_name ORDER BY seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY index_name ORDER BY seq ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
