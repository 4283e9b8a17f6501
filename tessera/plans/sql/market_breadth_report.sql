WITH counted AS (
  SELECT index_name, trade_date, arg_max(close_px, seq) AS close_px
  FROM index_bars
  WHERE index_name IS NOT NULL AND trade_date IS NOT NULL AND close_px > 0
  GROUP BY index_name, trade_date
), compared AS (
  SELECT *, lag(close_px) OVER s AS previous, count(*) OVER b AS n, max(close_px) OVER b AS high, min(close_px) OVER b AS low
  FROM counted
  WINDOW s AS (PARTITION BY index_name ORDER BY trade_date),
         b AS (PARTITION BY index_name ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
), dates AS (
  SELECT trade_date, count(*) AS indices,
    count(*) FILTER (close_px > previous) AS advancing, count(*) FILTER (close_px < previous) AS declining,
    count(*) FILTER (n = 250 AND close_px > high) AS new_highs, count(*) FILTER (n = 250 AND close_px < low) AS new_lows,
    avg(close_px / previous - 1) AS mean_return
  FROM compared GROUP BY trade_date
)
SELECT *, 100 * product(1 + coalesce(mean_return, 0)) OVER (ORDER BY trade_date) AS composite FROM dates
