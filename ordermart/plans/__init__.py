"""DataFrame transformations that turn raw order lines into billed and repaired sales lines.

Each step adds columns and preserves its input columns, so reports can compose just the steps they
need. ``layouts`` lists the output columns that are persisted.
"""
