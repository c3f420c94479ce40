WITH peaks AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM daily_bars
),
troughs AS (
    SELECT ticker, peak, 100 * (peak - close) / peak AS drawdown_pct,
        CASE WHEN close < peak THEN date END AS trough_date
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY close / peak, date) = 1
)
SELECT ticker, drawdown_pct, min(date) FILTER (close = peak AND date < trough_date) AS peak_date, trough_date,
    min(date) FILTER (close >= peak AND date > trough_date) AS recovery_date
FROM troughs JOIN daily_bars USING (ticker)
GROUP BY ALL
