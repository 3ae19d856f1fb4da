"""Readers for wide cumulative-count tables (Parquet or CSV)."""
