"""Incremental daily ingest of one cluster's logs into the warehouse."""
