-- Bar date and load time of every raw row.
SELECT symbol, date, loaded_at FROM daily_bars
