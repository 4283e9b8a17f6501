-- Daily return per index on the raw export: close / previous close - 1 (x/0 = +/-inf, 0/0 = null).
SELECT seq, index_name, trade_date,
       CASE WHEN index_name IS NOT NULL THEN
         (CASE WHEN prev = 0 THEN CASE WHEN close_px > 0 THEN 'inf'::DOUBLE WHEN close_px < 0 THEN '-inf'::DOUBLE END
               ELSE close_px / prev END) - 1
       END AS daily_return
FROM (SELECT *, lag(close_px) OVER (PARTITION BY index_name ORDER BY seq) AS prev FROM index_bars)
