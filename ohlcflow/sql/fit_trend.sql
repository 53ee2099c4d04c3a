-- Least-squares line of close on bar position per symbol.
WITH bars AS (
WITH daily AS (
    SELECT DISTINCT symbol, date,
        CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
        CAST(volume AS DOUBLE) AS volume
    FROM daily_bars
),
frame_rows AS (
    SELECT date, unnest(tickers) AS symbol, unnest(open) AS open, unnest(high) AS high,
           unnest(low) AS low, unnest(close) AS close, unnest(adj_close) AS adj_close,
           unnest(volume) AS volume
    FROM provider_frames
),
frames AS (
    SELECT DISTINCT symbol, date,
        CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
        CAST(volume AS DOUBLE) AS volume
    FROM frame_rows
    WHERE symbol IS NOT NULL
      AND (open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
           OR adj_close IS NOT NULL OR volume IS NOT NULL)
)
SELECT * FROM daily
UNION ALL
SELECT * FROM frames
)
, t AS (SELECT symbol, close, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS DOUBLE) AS t FROM bars)
SELECT symbol,
    CASE WHEN count(close) = 1 THEN 0.0 WHEN count(close) > 1 THEN regr_slope(close, t) END AS slope,
    CASE WHEN count(close) = 1 THEN any_value(close) FILTER (WHERE close IS NOT NULL)
         WHEN count(close) > 1 THEN regr_intercept(close, t) END AS intercept,
    count(*) AS n_bars, count(close) AS n_fit
FROM t GROUP BY symbol
