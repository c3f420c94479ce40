WITH objects AS (
    SELECT feed, file_name, 'envelope' AS level, document AS fields FROM landed_files
    UNION ALL
    SELECT feed, file_name, 'record', record FROM landed_records
),
pairs AS (
    SELECT feed, file_name, level, unnest(json_keys(fields)) AS field, unnest(json_type(fields, '$.*')) AS json_kind
    FROM objects
)
SELECT feed, level, field,
    CASE WHEN json_kind = 'VARCHAR' THEN 'string'
        WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_kind) END AS kind,
    count(*) AS occurrences, count(DISTINCT file_name) AS files,
    CASE WHEN level = 'envelope'
        THEN field IN ('results', 'status', 'request_id', 'count') OR (feed = 'tickers' AND field = 'next_url')
    WHEN feed = 'bars' THEN field IN ('T', 'v', 'vw', 'o', 'c', 'h', 'l', 't', 'n')
    ELSE field IN ('ticker', 'name', 'market', 'locale', 'primary_exchange', 'type', 'active', 'currency_name', 'cik',
        'composite_figi', 'share_class_figi', 'last_updated_utc')
    END AS declared
FROM pairs
GROUP BY ALL
