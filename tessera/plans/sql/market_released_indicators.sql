-- The joined indicators when every check of the cleaned prices passes; otherwise no rows.
WITH rf AS (
  SELECT seq,
    last_value(index_name IGNORE NULLS) OVER w AS index_name,
    last_value(trade_date IGNORE NULLS) OVER w AS trade_date,
    last_value(open_px IGNORE NULLS) OVER w AS open_px,
    last_value(high_px IGNORE NULLS) OVER w AS high_px,
    last_value(low_px IGNORE NULLS) OVER w AS low_px,
    last_value(close_px IGNORE NULLS) OVER w AS close_px,
    last_value(volume IGNORE NULLS) OVER w AS volume,
    last_value(turnover IGNORE NULLS) OVER w AS turnover,
    last_value(pe_ratio IGNORE NULLS) OVER w AS pe_ratio,
    last_value(pb_ratio IGNORE NULLS) OVER w AS pb_ratio,
    last_value(div_yield IGNORE NULLS) OVER w AS div_yield
  FROM index_bars
  WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c AS (
  SELECT 1 AS position, 'missing' AS "check",
         count(*) FILTER (WHERE index_name IS NULL OR trade_date IS NULL OR open_px IS NULL OR high_px IS NULL
           OR low_px IS NULL OR close_px IS NULL OR volume IS NULL OR turnover IS NULL OR pe_ratio IS NULL
           OR pb_ratio IS NULL OR div_yield IS NULL) AS violations,
         'Error: Missing values detected.' AS msg FROM rf
  UNION ALL SELECT 2, 'negative_open_px', count(*) FILTER (WHERE open_px < 0), 'Error: Negative values found in Open column.' FROM rf
  UNION ALL SELECT 3, 'negative_high_px', count(*) FILTER (WHERE high_px < 0), 'Error: Negative values found in High column.' FROM rf
  UNION ALL SELECT 4, 'negative_low_px', count(*) FILTER (WHERE low_px < 0), 'Error: Negative values found in Low column.' FROM rf
  UNION ALL SELECT 5, 'negative_close_px', count(*) FILTER (WHERE close_px < 0), 'Error: Negative values found in Close column.' FROM rf
  UNION ALL SELECT 6, 'duplicate_key', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM rf GROUP BY index_name, trade_date)),
         'Error: Duplicate dates detected in Index Name and Date combination.'
),
rep AS (SELECT position::INTEGER AS position, "check", violations::BIGINT AS violations, violations = 0 AS passed,
       CASE WHEN violations <> 0 THEN msg END AS message
FROM c
),
joined AS (
SELECT * FROM (WITH f AS (
  SELECT seq,
    last_value(index_name IGNORE NULLS) OVER w AS index_name,
    last_value(trade_date IGNORE NULLS) OVER w AS trade_date,
    last_value(close_px IGNORE NULLS) OVER w AS close_px
  FROM index_bars
  WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
, r AS (
  SELECT *, CASE WHEN index_name IS NOT NULL THEN
           (CASE WHEN p1 = 0 THEN CASE WHEN close_px > 0 THEN 'inf'::DOUBLE WHEN close_px < 0 THEN '-inf'::DOUBLE END
                 ELSE close_px / p1 END) - 1 END AS daily_return,
         CASE WHEN index_name IS NOT NULL THEN
           (CASE WHEN p5 = 0 THEN CASE WHEN close_px > 0 THEN 'inf'::DOUBLE WHEN close_px < 0 THEN '-inf'::DOUBLE END
                 ELSE close_px / p5 END) - 1 END AS weekly_return
  FROM (SELECT *, lag(close_px) OVER s AS p1, lag(close_px, 5) OVER s AS p5 FROM f
        WINDOW s AS (PARTITION BY index_name ORDER BY seq))
), g AS (
  SELECT *, CASE WHEN isfinite(daily_return) THEN daily_return END AS fr,
            CASE WHEN isfinite(close_px) THEN close_px END AS fc FROM r
)
, m AS (
SELECT seq, index_name, trade_date, daily_return, weekly_return,
  CASE WHEN index_name IS NOT NULL AND count(fr) OVER w7 = 7 THEN stddev_samp(fr) OVER w7 END AS "7_day_volatility",
  CASE WHEN index_name IS NOT NULL AND count(fr) OVER w30 = 30 THEN stddev_samp(fr) OVER w30 END AS "30_day_volatility",
  CASE WHEN index_name IS NOT NULL AND count(fc) OVER w7 = 7 THEN avg(fc) OVER w7 END AS "7_day_moving_avg",
  CASE WHEN index_name IS NOT NULL AND count(fc) OVER w30 = 30 THEN avg(fc) OVER w30 END AS "30_day_moving_avg"
FROM g
WINDOW w7 AS (PARTITION BY index_name ORDER BY seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY index_name ORDER BY seq ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)

)
SELECT d.index_name, d.trade_date, d.daily_return, w.weekly_return,
       v."7_day_volatility", v."30_day_volatility", a."7_day_moving_avg", a."30_day_moving_avg"
FROM (SELECT index_name, trade_date, daily_return FROM m) d
LEFT JOIN (SELECT index_name, trade_date, weekly_return FROM m) w
  ON d.index_name IS NOT DISTINCT FROM w.index_name AND d.trade_date IS NOT DISTINCT FROM w.trade_date
LEFT JOIN (SELECT index_name, trade_date, "7_day_volatility", "30_day_volatility" FROM m) v
  ON d.index_name IS NOT DISTINCT FROM v.index_name AND d.trade_date IS NOT DISTINCT FROM v.trade_date
LEFT JOIN (SELECT index_name, trade_date, "7_day_moving_avg", "30_day_moving_avg" FROM m) a
  ON d.index_name IS NOT DISTINCT FROM a.index_name AND d.trade_date IS NOT DISTINCT FROM a.trade_date
)
)
SELECT * FROM joined WHERE NOT EXISTS (SELECT 1 FROM rep WHERE NOT passed)
