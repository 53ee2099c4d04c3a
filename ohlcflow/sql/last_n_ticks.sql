-- Each symbol's 50 latest ticks, rank 1 for the latest.
WITH t AS (SELECT DISTINCT symbol, tick_id, ts, price FROM ticks WHERE price IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) AS INTEGER) AS rank FROM t)
SELECT symbol, rank, tick_id, ts, price FROM r WHERE rank <= 50
