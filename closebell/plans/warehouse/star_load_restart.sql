WITH dates AS (
    SELECT date, count(*) AS date_rows FROM (FROM dim_date UNION ALL FROM new_dates)
    WHERE date IS NOT NULL
    GROUP BY date
),
facts AS (
    SELECT date, count(*) AS fact_rows, count(DISTINCT ticker) AS tickers
    FROM (FROM fact_daily_price UNION ALL FROM new_facts)
    GROUP BY date
)
SELECT date, coalesce(date_rows, 0) AS date_rows, coalesce(fact_rows, 0) AS fact_rows, coalesce(tickers, 0) AS tickers
FROM dates FULL JOIN facts USING (date)
