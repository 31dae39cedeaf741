"""Readers for extracts, export files and feeds, and table storage for published results."""
