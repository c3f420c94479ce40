SELECT ticker, date, open, close, high, low, volume, vwap, transactions, versions
FROM closing_versions SEMI JOIN stg_tickers USING (ticker)
JOIN (SELECT ticker, date, count(*) AS versions FROM latest_deliveries GROUP BY ALL) USING (ticker, date)
