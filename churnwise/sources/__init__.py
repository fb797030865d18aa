"""Readers for the four raw customer extracts (Parquet and CSV)."""
