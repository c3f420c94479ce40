WITH month_ends AS (
    SELECT ticker, date_trunc('month', date) AS month_start, arg_max(close, date) AS close FROM daily_bars GROUP BY ALL
),
monthly AS (
    SELECT this.ticker, year(this.month_start)::INT AS year, strftime(this.month_start, 'm%m') AS label,
        100 * (this.close - base.close) / base.close AS return_pct
    FROM month_ends AS this
    LEFT JOIN month_ends AS base ON base.ticker = this.ticker AND base.month_start = this.month_start - INTERVAL 1 MONTH
)
SELECT * FROM monthly PIVOT (
    max(return_pct) FOR label IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
)
