"""Data quality checks for the landing directories, staging and the star schema."""
