"""Readers and writers: CSV exports, Parquet tables, JSON Lines and relational databases."""
