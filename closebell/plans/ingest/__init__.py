"""Feed ingestion into staging: extracts, file loads and maintenance of staged bars."""
