SELECT bar.ticker, timestamp, last_updated_utc AS listed_at, primary_exchange, lower(type) AS type, active
FROM latest_deliveries AS bar
ASOF LEFT JOIN listing_versions AS listing ON bar.ticker = listing.ticker AND timestamp >= last_updated_utc
