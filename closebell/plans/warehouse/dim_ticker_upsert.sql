SELECT ticker, lower(listed.market) AS market, lower(listed.type) AS type, CASE
    WHEN earlier.ticker IS NULL THEN 'insert'
    WHEN lower(listed.market) IS DISTINCT FROM earlier.market THEN 'update'
    WHEN lower(listed.type) IS DISTINCT FROM earlier.type THEN 'update'
    ELSE 'keep'
END AS action
FROM latest_listings AS listed LEFT JOIN stored_tickers AS earlier USING (ticker)
UNION ALL
SELECT *, 'keep' FROM stored_tickers ANTI JOIN latest_listings USING (ticker)
