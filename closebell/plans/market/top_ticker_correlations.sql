WITH chosen AS (
    SELECT ticker, date, daily_return
    FROM bar_series
    WHERE bar_number > 1 AND ticker IN (
        SELECT ticker FROM daily_bars GROUP BY ticker ORDER BY sum(if(volume > 0, volume, 0)) DESC, ticker LIMIT 50
    )
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
    CASE WHEN count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1
        THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM chosen AS a JOIN chosen AS b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY ALL
HAVING days >= 30
