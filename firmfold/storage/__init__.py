"""Parquet tables on shared storage: scratch tables, committed stages and upsertable tables."""
