"""Dashboard metrics that compare or aggregate tickers across the market."""
