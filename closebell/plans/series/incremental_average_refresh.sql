WITH new_bars AS (
    SELECT ticker, date, close
    FROM keyed_rows SEMI JOIN daily_bars USING (ticker) ANTI JOIN daily_bars AS stored USING (ticker, date)
    WHERE close > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY timestamp DESC, loaded_at DESC, volume DESC, close DESC
    ) = 1
)
SELECT *, avg(close) OVER last_7 AS avg_7, avg(close) OVER last_30 AS avg_30
FROM (SELECT ticker, date, close, false AS is_new FROM daily_bars UNION ALL SELECT *, true FROM new_bars)
WINDOW last_7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
    last_30 AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
QUALIFY bool_or(is_new) OVER last_30
