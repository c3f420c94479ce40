WITH seen AS (
    SELECT ticker, timestamp, timezone('America/New_York', timestamp)::DATE AS date,
        timezone('UTC', loaded_at)::DATE AS run_date
    FROM stg_prices
),
dates AS (
    SELECT date, min(run_date) AS added_on FROM seen WHERE date IS NOT NULL GROUP BY date
),
bars AS (
    SELECT min(run_date) AS seen_on, added_on, ticker IN (SELECT ticker FROM latest_listings) AS listed
    FROM seen JOIN dates USING (date)
    WHERE ticker IS NOT NULL
    GROUP BY ticker, timestamp, added_on
),
runs AS (
    SELECT run_date,
        (SELECT count(*) FROM dates WHERE added_on = run_date) AS new_dates,
        (SELECT count(*) FROM bars WHERE seen_on = run_date AND listed AND added_on = seen_on) AS loaded,
        (SELECT count(*) FROM bars WHERE seen_on = run_date AND listed AND added_on < seen_on) AS lost,
        (SELECT count(*) FROM bars WHERE seen_on = run_date AND NOT listed) AS rejected
    FROM (SELECT DISTINCT run_date FROM seen)
)
SELECT *, sum(loaded) OVER (ORDER BY run_date)::BIGINT AS total_loaded FROM runs
