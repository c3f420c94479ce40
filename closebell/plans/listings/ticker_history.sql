WITH versions AS (
    SELECT ticker, last_updated_utc AS valid_from,
        struct_pack(name, market := lower(market), type := lower(type), primary_exchange, active) AS tracked
    FROM listing_versions
    WHERE last_updated_utc IS NOT NULL
),
starts AS (
    SELECT * FROM versions QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ticker ORDER BY valid_from)
)
SELECT ticker, (row_number() OVER periods)::INT AS version, tracked.*, valid_from,
    lead(valid_from) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY ticker ORDER BY valid_from)
