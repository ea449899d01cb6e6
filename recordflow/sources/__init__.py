"""Readers: text files, Parquet tables, databases, topics and tick sources."""
