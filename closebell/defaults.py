"""Default job parameters, fixed so that runs are reproducible."""

from datetime import date

RUN_DATE = date(2026, 2, 17)
TRAINING_CUTOFF = date(2025, 7, 1)

UTC = "UTC"
EXCHANGE_ZONE = "America/New_York"

TICKER_BUCKETS = 32
