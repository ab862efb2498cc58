"""Schemas, readers and ingestion for the order system's raw tables."""
