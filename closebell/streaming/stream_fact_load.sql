SELECT ticker, date, open, close, high, low, volume, vwap, transactions, timestamp AS as_of
FROM closing_versions SEMI JOIN dim_ticker USING (ticker)
