WITH bases AS (
    SELECT bar.ticker, bar.date, bar.close,
        sum(if(past.date >= date_trunc('month', bar.date) AND past.volume > 0, past.volume, 0)) AS mtd_volume,
        arg_max(past.close, past.date) FILTER (past.date < date_trunc('month', bar.date)) AS month_base,
        arg_max(past.close, past.date) FILTER (past.date < date_trunc('year', bar.date)) AS year_base,
        arg_max(past.close, past.date) FILTER (past.date <= bar.date - INTERVAL 1 YEAR) AS year_ago_close
    FROM daily_bars AS bar JOIN daily_bars AS past ON past.ticker = bar.ticker AND past.date <= bar.date
    GROUP BY ALL
)
SELECT ticker, date, close, mtd_volume, 100 * (close - month_base) / month_base AS mtd_return_pct,
    100 * (close - year_base) / year_base AS ytd_return_pct, year_ago_close
FROM bases
