"""Readers: stored tables, CSV and Parquet monthly files, lookups."""
