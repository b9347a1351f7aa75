"""Readers and writers for input CSV files, settings, results and stored tables."""
