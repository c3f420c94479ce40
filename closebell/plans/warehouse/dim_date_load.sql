SELECT * FROM new_dates
