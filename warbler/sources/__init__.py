"""Readers and writers: Parquet tables, text files, JSON and tuple lines."""
