WITH moments AS (
    SELECT ticker, timestamp, count(*) AS deliveries,
        epoch(timestamp) - lag(epoch(timestamp)) OVER (PARTITION BY ticker ORDER BY timestamp) > 120 * 3600 AS breaks
    FROM keyed_rows
    GROUP BY ticker, timestamp
)
SELECT ticker, min(timestamp) AS first_bar, max(timestamp) AS last_bar, sum(deliveries)::BIGINT AS deliveries
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY ticker ORDER BY timestamp) AS spell FROM moments)
GROUP BY ticker, spell
