WITH staged AS (
    SELECT ticker, count(*) AS staged_rows FROM stg_prices WHERE ticker IS NOT NULL GROUP BY ticker
),
facts AS (
    SELECT ticker, count(*) AS fact_rows, min(date) AS first_fact_date, max(date) AS last_fact_date
    FROM fact_daily_price
    GROUP BY ticker
)
SELECT ticker, ticker IN (SELECT ticker FROM latest_listings) AS listed,
    ticker IN (SELECT ticker FROM stored_tickers) AS in_dimension,
    coalesce(staged_rows, 0) AS staged_rows, coalesce(fact_rows, 0) AS fact_rows, first_fact_date, last_fact_date,
    (max(last_fact_date) OVER () - last_fact_date)::INT AS days_stale
FROM known_tickers FULL JOIN staged USING (ticker) FULL JOIN facts USING (ticker)
