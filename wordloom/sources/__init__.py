"""Readers and writers for tables, text files, keyed tables with upsert support, and saved models."""
