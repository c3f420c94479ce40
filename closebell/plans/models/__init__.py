"""Models trained on price history and ticker listings."""
