SELECT * FROM ticker_snapshot UNION SELECT ticker, lower(market), lower(type) FROM latest_listings
