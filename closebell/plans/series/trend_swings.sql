WITH RECURSIVE walk AS (
    SELECT ticker, bar_number, true AS rising, struct_pack(date, close) AS candidate, false AS reversed,
        struct_pack(date, close) AS former, date AS confirmed_on
    FROM bar_series
    WHERE bar_number = 1
    UNION ALL
    SELECT ticker, bar_number, rising <> reverses, if(reverses OR extends, struct_pack(date, close), candidate),
        reverses, candidate, date
    FROM (
        SELECT bar.*, rising, candidate,
            if(rising, bar.close > candidate.close, bar.close < candidate.close) AS extends,
            if(rising, bar.close <= 0.9::DOUBLE * candidate.close,
                bar.close >= 1.1::DOUBLE * candidate.close) AS reverses
        FROM walk JOIN bar_series AS bar ON bar.ticker = walk.ticker AND bar.bar_number = walk.bar_number + 1
    )
)
SELECT ticker, former.*, if(rising, 'trough', 'peak') AS kind, confirmed_on FROM walk WHERE reversed
