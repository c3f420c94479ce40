WITH entered AS (SELECT ingestion_date AS date, count(*) AS n FROM loaded_days GROUP BY ALL),
landed AS (
    SELECT named_day AS date, count(*) AS n
    FROM landed_files
    WHERE feed = 'bars' AND suffix(file_name, '.json')
    GROUP BY ALL
),
staged AS (SELECT date, count(*) AS n FROM staged_rows GROUP BY date),
marked AS (SELECT date, count(*) AS n FROM dim_date GROUP BY date),
stored AS (
    SELECT date, n, -quantile_disc(-n, 0.5) OVER (ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS usual
    FROM (SELECT date, count(DISTINCT ticker) AS n FROM fact_daily_price GROUP BY date)
)
SELECT date, coalesce(entered.n, 0) AS ledger_entries, coalesce(landed.n, 0) AS landed_files,
    coalesce(staged.n, 0) AS staged_rows, coalesce(marked.n, 0) AS calendar_rows, coalesce(stored.n, 0) AS fact_tickers,
    usual AS usual_tickers,
    CASE
        WHEN stored.n > 0 AND marked.n IS NULL THEN 'unmarked_facts'
        WHEN stored.n < 0.9::DOUBLE * usual THEN 'partial'
        WHEN stored.n > 0 THEN 'loaded'
        WHEN marked.n > 0 THEN 'marked_without_facts'
        WHEN staged.n > 0 THEN 'staged'
        WHEN landed.n > 0 THEN 'landed'
        ELSE 'entered_only'
    END AS state
FROM entered
FULL JOIN landed USING (date) FULL JOIN staged USING (date) FULL JOIN marked USING (date) FULL JOIN stored USING (date)
WHERE date IS NOT NULL
