-- Indicators from first and from latest closes, where a corrected close enters them.
WITH s AS (
  SELECT index_name, trade_date, arg_min(close_px, seq) AS a, arg_max(close_px, seq) AS b
  FROM index_bars WHERE index_name IS NOT NULL AND trade_date IS NOT NULL AND close_px > 0 GROUP BY ALL
), r AS (
  SELECT *, a <> b AS c, a / lag(a) OVER w - 1 AS ra, b / lag(b) OVER w - 1 AS rb
  FROM s WINDOW w AS (PARTITION BY index_name ORDER BY trade_date)
), m AS (
  SELECT index_name, trade_date, unnest([
    {'measure': 'daily_return', 'o': ra, 'n': rb, 'c': c OR lag(c) OVER w},
    {'measure': 'weekly_return', 'o': a / lag(a, 5) OVER w - 1, 'n': b / lag(b, 5) OVER w - 1, 'c': c OR lag(c, 5) OVER w},
    {'measure': '7_day_volatility', 'o': CASE WHEN count(ra) OVER w7 = 7 THEN stddev_samp(ra) OVER w7 END,
     'n': CASE WHEN count(rb) OVER w7 = 7 THEN stddev_samp(rb) OVER w7 END, 'c': bool_or(c) OVER w8},
    {'measure': '30_day_volatility', 'o': CASE WHEN count(ra) OVER w30 = 30 THEN stddev_samp(ra) OVER w30 END,
     'n': CASE WHEN count(rb) OVER w30 = 30 THEN stddev_samp(rb) OVER w30 END, 'c': bool_or(c) OVER w31},
    {'measure': '7_day_moving_avg', 'o': CASE WHEN count(a) OVER w7 = 7 THEN avg(a) OVER w7 END,
     'n': CASE WHEN count(b) OVER w7 = 7 THEN avg(b) OVER w7 END, 'c': bool_or(c) OVER w7},
    {'measure': '30_day_moving_avg', 'o': CASE WHEN count(a) OVER w30 = 30 THEN avg(a) OVER w30 END,
     'n': CASE WHEN count(b) OVER w30 = 30 THEN avg(b) OVER w30 END, 'c': bool_or(c) OVER w30}
  ]) AS v
  FROM r
  WINDOW w AS (PARTITION BY index_name ORDER BY trade_date),
    w7 AS (PARTITION BY index_name ORDER BY trade_date ROWS 6 PRECEDING),
    w8 AS (PARTITION BY index_name ORDER BY trade_date ROWS 7 PRECEDING),
    w30 AS (PARTITION BY index_name ORDER BY trade_date ROWS 29 PRECEDING),
    w31 AS (PARTITION BY index_name ORDER BY trade_date ROWS 30 PRECEDING)
)
SELECT index_name, trade_date, v.measure AS measure, v.o AS old_value, v.n AS new_value FROM m WHERE v.c AND v.n IS NOT NULL
