-- The last line (largest seq) of each index-date pair, nulls equal.
SELECT * FROM index_bars
QUALIFY row_number() OVER (PARTITION BY index_name, trade_date ORDER BY seq DESC) = 1
