SELECT * FROM latest_landed_bars
