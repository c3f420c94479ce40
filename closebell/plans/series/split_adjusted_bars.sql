WITH moves AS (
    SELECT ticker, date, ln(prior_close / close) AS fall, greatest(prior_close / close, close / prior_close) AS jump,
        greatest(
            abs(ln(prior_close / lag(close, 2) OVER days)),
            abs(ln(close / lead(close) OVER days)),
            abs(ln(close / CASE WHEN open > 0 THEN open END))
        ) AS unrest,
        least(greatest(4 * median(abs(ln(prior_close / close))) OVER (PARTITION BY ticker), 0.03), 0.08) AS tolerance,
        bar_number
    FROM bar_series
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
),
rounded AS (
    SELECT *, round_even(jump / step, 0) * step AS ratio
    FROM (
        SELECT *, unnest([10 ** floor(log10(jump)), 5, 1, CASE WHEN jump < 3 THEN 0.5 END]) AS step,
            unnest(range(4)) AS choice
        FROM moves
        WHERE bar_number > 2 AND unrest <= abs(fall) / 3
    )
),
candidates AS (
    SELECT ticker, date, arg_min(ratio ** sign(fall), choice) AS ratio
    FROM rounded
    WHERE ratio > 1 AND abs(ln(jump / nullif(ratio, 0))) <= tolerance
    GROUP BY ticker, date
),
stretches AS (
    SELECT ticker, date, ratio, ln(CASE WHEN volume > 0 THEN volume END) AS log_volume,
        count(ratio) OVER (PARTITION BY ticker ORDER BY date) AS jumps
    FROM daily_bars LEFT JOIN candidates USING (ticker, date)
),
volumes AS (
    SELECT *, avg(log_volume) OVER (stretch ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS volume_from,
        avg(log_volume) OVER (stretch ROWS 9 PRECEDING) AS volume_until
    FROM stretches
    WINDOW stretch AS (PARTITION BY ticker, jumps ORDER BY date)
),
splits AS (
    SELECT ticker, date, CASE WHEN shift / ln(ratio) BETWEEN 0.5 AND 2 THEN ratio END AS split_ratio,
        CASE WHEN split_ratio IS NULL THEN ratio END AS suspected_ratio
    FROM (SELECT *, volume_from - lag(volume_until) OVER (PARTITION BY ticker ORDER BY date) AS shift FROM volumes)
    WHERE ratio IS NOT NULL
),
factored AS (
    SELECT *,
        coalesce((SELECT product(split_ratio) FROM splits WHERE ticker = bar.ticker AND date > bar.date), 1) AS factor
    FROM daily_bars AS bar
)
SELECT ticker, date, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
    vwap / factor AS vwap, volume * factor AS volume, split_ratio, suspected_ratio, factor
FROM factored LEFT JOIN splits USING (ticker, date)
