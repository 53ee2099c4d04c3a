-- Fourteen-row plain means of gain and loss, NULL on the first 13 rows.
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
),
changes AS (
    SELECT *, close - lag(close) OVER w AS chg, row_number() OVER w AS rn
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
gains AS (
    SELECT *, CASE WHEN chg > 0 THEN chg ELSE 0.0 END AS gain,
              CASE WHEN chg < 0 THEN -chg ELSE 0.0 END AS loss
    FROM changes
),
raw AS (
    SELECT symbol, date, open, high, low, close, adj_close, volume, rn,
        avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma50,
        avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS ma200,
        avg(gain) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
        avg(loss) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss,
        avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bb_mid,
        coalesce(stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS bb_std
    FROM gains WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
ind AS (
    SELECT *,
        CASE WHEN rn < 14 THEN 50.0
             WHEN avg_loss > 0 THEN 100.0 - 100.0 / (1.0 + avg_gain / avg_loss)
             WHEN avg_gain > 0 THEN 100.0
             ELSE 50.0 END AS rsi,
        bb_mid + 2.0 * bb_std AS bb_upper,
        bb_mid - 2.0 * bb_std AS bb_lower
    FROM raw
)
SELECT symbol, date, CASE WHEN rn >= 14 THEN avg_gain END AS avg_gain, CASE WHEN rn >= 14 THEN avg_loss END AS avg_loss FROM raw
