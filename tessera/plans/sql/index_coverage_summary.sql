-- Per index: lines, distinct dates, first and last date, lines without a date.
SELECT index_name, count(*)::BIGINT AS line_count, count(DISTINCT trade_date)::BIGINT AS distinct_dates,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) FILTER (WHERE trade_date IS NULL)::BIGINT AS null_dates
FROM index_bars WHERE index_name IS NOT NULL GROUP BY index_name
