WITH verdicts AS (
    SELECT ticker, date, bool_or(
        (bar.open, bar.close, bar.high, bar.low, bar.volume, bar.vwap, bar.transactions)
        IS NOT DISTINCT FROM (fact.open, fact.close, fact.high, fact.low, fact.volume, fact.vwap, fact.transactions)
    ) AS is_held
    FROM closing_versions AS bar JOIN fact_daily_price AS fact USING (ticker, date)
    GROUP BY ticker, date
),
judged AS (
    SELECT timezone('UTC', loaded_at)::DATE AS load_date,
        CASE
            WHEN ticker IS NULL OR timestamp IS NULL THEN 'null_key'
            WHEN date NOT IN (FROM trading_days) THEN 'pending'
            WHEN is_held IS NULL THEN 'missing'
            WHEN is_held THEN 'archived'
            ELSE 'differing'
        END AS state
    FROM staged_rows LEFT JOIN verdicts USING (ticker, date)
)
SELECT load_date, count(*) FILTER (state = 'archived') AS archived, count(*) FILTER (state = 'null_key') AS null_key,
    count(*) FILTER (state = 'pending') AS pending, count(*) FILTER (state = 'missing') AS missing,
    count(*) FILTER (state = 'differing') AS differing
FROM judged
GROUP BY load_date
