SELECT *, CASE
    WHEN ticker IS NULL THEN 'null_ticker'
    WHEN timestamp IS NULL THEN 'null_timestamp'
    WHEN ticker NOT IN (SELECT ticker FROM known_tickers) THEN 'unknown_ticker'
END AS reason
FROM stg_prices
WHERE reason IS NOT NULL
