WITH counted AS (
  SELECT index_name, trade_date, arg_max(close_px, seq) AS close_px
  FROM index_bars
  WHERE index_name IS NOT NULL AND trade_date IS NOT NULL AND close_px > 0
  GROUP BY index_name, trade_date
), falls AS (
  SELECT *, substr(trade_date, 1, 7) AS month,
    close_px / max(close_px) OVER (PARTITION BY index_name ORDER BY trade_date) - 1 AS fall
  FROM counted
), months AS (
  SELECT index_name, month, count(*) AS sessions, arg_max(close_px, trade_date) AS close_px, min(fall) AS max_drawdown
  FROM falls GROUP BY index_name, month
)
SELECT index_name, month, sessions, close_px,
  close_px / lag(close_px) OVER (PARTITION BY index_name ORDER BY month) - 1 AS monthly_return, max_drawdown
FROM months
