SELECT ticker, lower(market) AS market, lower(type) AS type, active, last_updated_utc,
    max(landed_at) OVER (PARTITION BY ticker) AS last_seen
FROM landed_listings
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY recency) = 1
