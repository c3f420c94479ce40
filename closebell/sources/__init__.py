"""Storage layer: landing folders, tables, relational databases and scratch space."""
