-- Index-date pairs on two or more lines, nulls equal.
SELECT index_name, trade_date, count(*)::BIGINT AS line_count, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT close_px)::BIGINT AS distinct_closes
FROM index_bars GROUP BY index_name, trade_date HAVING count(*) >= 2
