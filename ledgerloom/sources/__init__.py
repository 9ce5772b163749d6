"""Readers: stored tables, CSV files and landed CSV lines."""
