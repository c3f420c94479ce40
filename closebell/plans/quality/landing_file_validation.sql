WITH envelopes AS (
    SELECT *,
        CASE WHEN json_type(document, '$.results') = 'ARRAY'
            THEN json_array_length(document, '$.results')::BIGINT END AS records,
        CASE WHEN json_type(document, '$.count') IN ('BIGINT', 'UBIGINT')
            THEN (document ->> 'count')::BIGINT END AS declared_count
    FROM landed_files
)
SELECT feed, file_name, CASE
    WHEN NOT suffix(file_name, '.json') THEN 'ignored'
    WHEN document IS NULL THEN 'malformed'
    WHEN records IS NULL THEN 'no_results'
    WHEN records = 0 THEN 'empty'
    WHEN records IS DISTINCT FROM declared_count THEN 'count_mismatch'
    ELSE 'ok'
END AS verdict, records, declared_count, document ->> 'status' AS status
FROM envelopes
