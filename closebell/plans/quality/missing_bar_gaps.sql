WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_number FROM trading_days
),
lives AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM fact_daily_price GROUP BY ticker
),
missed AS (
    SELECT ticker, date, day_number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS gap
    FROM lives JOIN calendar ON date > first_date AND date < last_date ANTI JOIN fact_daily_price USING (ticker, date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days FROM missed GROUP BY ticker, gap
