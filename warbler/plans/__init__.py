"""Queries over a data folder, and the end-to-end jobs."""
