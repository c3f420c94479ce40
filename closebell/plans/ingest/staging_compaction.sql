SELECT * EXCLUDE (date)
FROM latest_deliveries
JOIN (SELECT ticker, timestamp, count(*) AS copies FROM stg_prices GROUP BY ALL) USING (ticker, timestamp)
