"""Readers for Parquet tables, databases, change feeds and bulk files."""
