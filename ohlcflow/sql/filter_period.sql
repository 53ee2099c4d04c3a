-- Per valid request, its symbol's bars inside the requested period.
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
req AS (
    SELECT request_id, mode,
        CASE WHEN length(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g'))) > 0
             THEN upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) END AS symbol,
        lower(regexp_replace(period, '^\s+|\s+$', '', 'g')) AS period,
        DATE '1970-01-01' + CAST(floor(epoch_us(requested_at) / 86400000000) AS INTEGER) AS as_of,
        forecast_days, investment
    FROM analysis_requests
),
months AS (
    SELECT *, CASE period WHEN '6mo' THEN 6 WHEN '1y' THEN 12 WHEN '2y' THEN 24 WHEN '5y' THEN 60 END AS m
    FROM req
),
checked AS (
    SELECT *,
        CASE WHEN symbol IS NULL THEN 'no_ticker'
             WHEN period IS NULL OR period NOT IN ('6mo', '1y', '2y', '5y', 'max') THEN 'bad_period'
             WHEN forecast_days IS NULL OR forecast_days < 1 OR forecast_days > 60 THEN 'bad_days'
             WHEN investment IS NULL OR isnan(investment) OR investment < 1000 THEN 'bad_investment'
             WHEN NOT EXISTS (
                 SELECT 1 FROM bars b
                 WHERE b.symbol = months.symbol AND b.date <= months.as_of
                   AND (months.m IS NULL OR b.date > months.as_of - to_months(months.m))
             ) THEN 'no_data'
        END AS reason
    FROM months
)
SELECT b.*, c.request_id
FROM checked c JOIN bars b
  ON b.symbol = c.symbol AND b.date <= c.as_of AND (c.m IS NULL OR b.date > c.as_of - to_months(c.m))
WHERE c.reason IS NULL
