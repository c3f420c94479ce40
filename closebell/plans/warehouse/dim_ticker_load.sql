SELECT ticker, lower(market) AS market, lower(type) AS type FROM latest_listings ANTI JOIN dim_ticker USING (ticker)
