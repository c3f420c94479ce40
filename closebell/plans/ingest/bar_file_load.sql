SELECT * EXCLUDE (date) FROM unstaged_bars
