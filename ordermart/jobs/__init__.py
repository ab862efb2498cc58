"""Batch jobs that write the mart's tables: staging, daily history, merges and publication."""
