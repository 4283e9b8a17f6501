WITH counted AS (
  SELECT index_name, trade_date, arg_max(close_px, seq) AS close_px
  FROM index_bars
  WHERE index_name IS NOT NULL AND trade_date IS NOT NULL AND close_px > 0
  GROUP BY index_name, trade_date
), returns AS (
  SELECT index_name, trade_date, close_px / lag(close_px) OVER (PARTITION BY index_name ORDER BY trade_date) - 1 AS r
  FROM counted
)
SELECT a.index_name AS index_a, b.index_name AS index_b, count(*) AS common_dates,
  CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.index_name < b.index_name
WHERE a.r IS NOT NULL AND b.r IS NOT NULL
GROUP BY a.index_name, b.index_name HAVING count(*) >= 30
