SELECT * FROM trading_day_files
WHERE trade_date = (SELECT max(trade_date) FROM trading_day_files)
    AND trade_date NOT IN (SELECT ingestion_date FROM loaded_days)
