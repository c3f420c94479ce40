WITH steps AS (
    SELECT ticker, timezone('America/New_York', timestamp) AS local_time,
        volume - lag(volume) OVER (PARTITION BY ticker, local_time::DATE ORDER BY timestamp) AS gain
    FROM latest_deliveries
    WHERE volume >= 0
)
SELECT ticker, hour(local_time)::INT AS hour, count(*) AS step_count, count(DISTINCT local_time::DATE) AS days,
    sum(gain) AS volume_gain, max(gain) AS max_gain
FROM steps
WHERE gain IS NOT NULL
GROUP BY ALL
