"""Readers: the service's tables, JSON trees, JSON staging, CSV text and stored Parquet."""
