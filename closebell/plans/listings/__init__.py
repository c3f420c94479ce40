"""Listing analysis over time: history, changes between pulls and issuer groups."""
