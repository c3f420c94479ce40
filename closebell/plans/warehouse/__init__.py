"""Load the star schema from staging: two dimension tables and the daily price fact table."""
