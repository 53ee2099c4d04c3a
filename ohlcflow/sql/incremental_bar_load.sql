-- After all batches: the clean daily bars of the whole input.
WITH clean AS (
    SELECT DISTINCT symbol, date,
        CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
        CAST(volume AS DOUBLE) AS volume, loaded_at
    FROM daily_bars
),
good AS (
    SELECT * FROM clean
    WHERE NOT (coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
               OR coalesce(close <= 0, false) OR coalesce(adj_close <= 0, false)
               OR coalesce(high < low, false))
)
SELECT * FROM good
