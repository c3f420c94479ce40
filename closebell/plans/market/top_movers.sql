WITH entries AS (
    SELECT *, 'gainers' AS board, daily_return AS score FROM bar_series WHERE daily_return > 0
    UNION ALL
    SELECT *, 'losers', -daily_return FROM bar_series WHERE daily_return < 0
    UNION ALL
    SELECT *, 'most_active', volume FROM bar_series WHERE volume > 0
)
SELECT date, board, row_number() OVER (PARTITION BY date, board ORDER BY score DESC, ticker)::INT AS place,
    ticker, close, volume, daily_return
FROM entries
QUALIFY place <= 10
