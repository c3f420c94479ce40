"""Per-ticker time series metrics for the dashboard."""
