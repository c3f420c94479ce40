"""Star schema exports for downstream consumers: snapshots, published folders and external tables."""
