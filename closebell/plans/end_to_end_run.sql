SELECT ticker, date::VARCHAR AS date, open, close, high, low, volume, vwap, transactions
FROM (FROM latest_deliveries UNION ALL BY NAME FROM unstaged_bars) ANTI JOIN trading_days USING (date)
WHERE ticker IN (
    SELECT ticker FROM known_tickers
    UNION
    SELECT ticker FROM landed_listings WHERE file_name NOT IN (SELECT filename FROM loaded_files)
)
