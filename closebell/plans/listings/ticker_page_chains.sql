WITH RECURSIVE usable AS (
    SELECT request_url, document ->> 'next_url' AS next_url, json_array_length(document, '$.results')::BIGINT AS size
    FROM landed_files
    WHERE feed = 'tickers' AND size > 0
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY landed_at DESC, file_name DESC) = 1
),
walk (start_url, address, visited, records) AS (
    SELECT DISTINCT request_url, request_url, []::VARCHAR[], 0::BIGINT
    FROM ticker_files
    WHERE NOT contains(request_url, 'cursor=')
    UNION ALL
    SELECT start_url, next_url, list_append(visited, address), records + size
    FROM walk JOIN usable ON address = request_url
    WHERE NOT list_contains(visited, address)
)
SELECT start_url,
    CASE WHEN address IS NULL THEN 'complete' WHEN list_contains(visited, address) THEN 'loop'
        ELSE 'broken' END AS state,
    len(visited) AS pages, records, CASE WHEN state = 'broken' THEN address END AS resume_url
FROM walk
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY start_url)
