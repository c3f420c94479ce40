SELECT ticker, timestamp, count(DISTINCT (open, close, high, low, volume, vwap, transactions)) AS variants,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    first(close ORDER BY loaded_at, volume DESC, close DESC) AS first_close,
    first(close ORDER BY loaded_at DESC, volume DESC, close DESC) AS last_close,
    first(volume ORDER BY loaded_at, volume DESC) AS first_volume,
    first(volume ORDER BY loaded_at DESC, volume DESC) AS last_volume
FROM keyed_rows
GROUP BY ALL
HAVING variants > 1
