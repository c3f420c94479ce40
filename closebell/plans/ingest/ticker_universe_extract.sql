SELECT * FROM latest_listings
WHERE active AND primary_exchange = 'XNYS' AND lower(market) = 'stocks'
ORDER BY ticker
LIMIT 50
