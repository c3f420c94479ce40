SELECT row_number() OVER (
    ORDER BY loaded_at DESC, ticker, timestamp, volume, vwap, open, close, high, low, transactions
)::INT AS position, *
FROM stg_prices
QUALIFY position <= 20
