-- Up or down against the symbol's previous tick, each tick_id once.
WITH t AS (SELECT DISTINCT symbol, tick_id, ts, price FROM ticks WHERE price IS NOT NULL)
SELECT symbol, tick_id, ts, price,
    CASE WHEN lag(price) OVER w IS NULL THEN NULL
         WHEN price >= lag(price) OVER w THEN 'up' ELSE 'down' END AS direction
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)
