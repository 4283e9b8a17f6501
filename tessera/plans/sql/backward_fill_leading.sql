-- Forward fill across series, then backward fill of what is left.
WITH f AS (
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
)
SELECT seq,
  first_value(index_name IGNORE NULLS) OVER b AS index_name,
  first_value(trade_date IGNORE NULLS) OVER b AS trade_date,
  first_value(open_px IGNORE NULLS) OVER b AS open_px,
  first_value(high_px IGNORE NULLS) OVER b AS high_px,
  first_value(low_px IGNORE NULLS) OVER b AS low_px,
  first_value(close_px IGNORE NULLS) OVER b AS close_px,
  first_value(volume IGNORE NULLS) OVER b AS volume,
  first_value(turnover IGNORE NULLS) OVER b AS turnover,
  first_value(pe_ratio IGNORE NULLS) OVER b AS pe_ratio,
  first_value(pb_ratio IGNORE NULLS) OVER b AS pb_ratio,
  first_value(div_yield IGNORE NULLS) OVER b AS div_yield
FROM f
WINDOW b AS (ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
