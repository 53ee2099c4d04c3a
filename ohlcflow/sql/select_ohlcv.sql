-- Known bar columns of the raw table, every row kept.
SELECT symbol, date, open, high, low, close, adj_close, volume FROM daily_bars
