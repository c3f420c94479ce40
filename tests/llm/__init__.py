"""Tests for corpus preparation. All texts, addresses, numbers and chat turns they generate are synthetic."""
