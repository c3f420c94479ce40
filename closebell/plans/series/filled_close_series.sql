WITH lives AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM daily_bars GROUP BY ticker
),
grid AS (
    SELECT ticker, date FROM lives JOIN trading_days ON date BETWEEN first_date AND last_date
)
SELECT grid.ticker, grid.date, close, bar.date AS source_date, bar.date < grid.date AS filled
FROM grid ASOF JOIN daily_bars AS bar ON grid.ticker = bar.ticker AND grid.date >= bar.date
