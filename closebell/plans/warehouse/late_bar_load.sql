SELECT ticker, date, open, close, high, low, volume, vwap, transactions, date IN (SELECT date FROM trading_days) AS late
FROM closing_versions SEMI JOIN known_tickers USING (ticker) ANTI JOIN fact_daily_price USING (ticker, date)
