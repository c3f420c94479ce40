WITH paired AS (
    SELECT ticker, daily_return AS own, avg(daily_return) OVER (PARTITION BY date) AS market
    FROM bar_series
    WHERE bar_number > 1
)
SELECT ticker, count(*) AS days,
    CASE WHEN min(own) < max(own) AND min(market) < max(market)
        THEN covar_samp(own, market) / var_samp(market) END AS beta,
    CASE WHEN beta IS NOT NULL THEN corr(own, market) END AS correlation
FROM paired
GROUP BY ticker
HAVING days >= 30
