WITH points AS (
    SELECT *, date - max(date) OVER (PARTITION BY ticker) AS day_offset FROM daily_bars
),
fits AS (
    SELECT ticker, count(*) AS days, max(date) AS last_date, min(close) = max(close) AS is_flat,
        regr_slope(close, day_offset) AS rate, regr_intercept(close, day_offset) AS fitted_last,
        regr_r2(close, day_offset) AS explained
    FROM points
    GROUP BY ticker
    HAVING days >= 3
)
SELECT ticker, days, last_date, if(is_flat OR abs(rate) <= 1e-12, 0, rate) AS slope, fitted_last,
    fitted_last + 30 * rate AS projected_30,
    CASE WHEN NOT is_flat THEN if(abs(explained) <= 1e-12, 0, explained) END AS r_squared
FROM fits
