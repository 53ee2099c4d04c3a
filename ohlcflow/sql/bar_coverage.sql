-- Span and completeness of every symbol's bar history.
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
, raw AS (
    SELECT symbol, count(*) AS n_rows_raw, count(DISTINCT date) AS raw_keys FROM daily_bars GROUP BY symbol
)
SELECT b.symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close,
       coalesce(any_value(r.n_rows_raw), 0) AS n_rows_raw,
       coalesce(any_value(r.n_rows_raw - r.raw_keys), 0) AS n_repeats
FROM bars b LEFT JOIN raw r ON b.symbol = r.symbol
GROUP BY b.symbol
