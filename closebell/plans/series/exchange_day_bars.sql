SELECT ticker, timezone('America/New_York', timestamp)::DATE AS trade_date, max(timestamp) AS timestamp,
    last(close ORDER BY timestamp) AS close, last(volume ORDER BY timestamp) AS volume, count(*) AS versions,
    count(*) FILTER (date <> timezone('America/New_York', timestamp)::DATE) AS shifted
FROM latest_deliveries
GROUP BY ALL
