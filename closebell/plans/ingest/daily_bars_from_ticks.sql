WITH properties AS (
    SELECT *, CASE WHEN json_valid(props) THEN json_extract(props, '$.k') END AS k FROM events
),
trades AS (
    SELECT *, CASE WHEN json_type(k) = 'UBIGINT' THEN k::DOUBLE ELSE 0 END AS size
    FROM properties
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
)
SELECT 'U' || user_id AS ticker, ts::DATE AS date,
    first(value ORDER BY ts, event_id, value) AS open, last(value ORDER BY ts, event_id, value) AS close,
    max(value) AS high, min(value) AS low, sum(size) AS volume,
    sum(value * size) / nullif(sum(size), 0) AS vwap, count(*) AS transactions
FROM trades
GROUP BY ALL
