"""Readers and writers: Parquet tables, landing-folder text lines and report text."""
