-- Current supplied model per symbol with nine coefficients in feature order.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC, model_id DESC) AS rn
    FROM model_specs
),
cur AS (SELECT * FROM ranked WHERE rn = 1),
pairs AS (
    SELECT symbol, lower(regexp_replace(unnest(feature_names), '^\s+|\s+$', '', 'g')) AS name,
           unnest(coefficients) AS coef
    FROM cur
),
agg AS (
    SELECT symbol,
        coalesce(sum(coef) FILTER (WHERE name = 'open'), 0.0) AS c0,
        coalesce(sum(coef) FILTER (WHERE name = 'high'), 0.0) AS c1,
        coalesce(sum(coef) FILTER (WHERE name = 'low'), 0.0) AS c2,
        coalesce(sum(coef) FILTER (WHERE name = 'volume'), 0.0) AS c3,
        coalesce(sum(coef) FILTER (WHERE name = 'ma50'), 0.0) AS c4,
        coalesce(sum(coef) FILTER (WHERE name = 'ma200'), 0.0) AS c5,
        coalesce(sum(coef) FILTER (WHERE name = 'rsi'), 0.0) AS c6,
        coalesce(sum(coef) FILTER (WHERE name = 'bb_upper'), 0.0) AS c7,
        coalesce(sum(coef) FILTER (WHERE name = 'bb_lower'), 0.0) AS c8,
        CAST(count(*) FILTER (WHERE name NOT IN ('open', 'high', 'low', 'volume', 'ma50', 'ma200', 'rsi',
                                                 'bb_upper', 'bb_lower')) AS INTEGER) AS n_unknown
    FROM pairs GROUP BY symbol
)
SELECT c.symbol, c.model_id, c.intercept,
    [coalesce(a.c0, 0.0), coalesce(a.c1, 0.0), coalesce(a.c2, 0.0), coalesce(a.c3, 0.0), coalesce(a.c4, 0.0),
     coalesce(a.c5, 0.0), coalesce(a.c6, 0.0), coalesce(a.c7, 0.0), coalesce(a.c8, 0.0)] AS coefficients,
    coalesce(a.n_unknown, 0) AS n_unknown
FROM cur c LEFT JOIN agg a ON a.symbol = c.symbol
