"""Structured Streaming jobs that incrementally update tables as source files arrive.

Order lines can arrive weeks late and must never be dropped, so watermarks cannot bound the state.
These jobs keep state in Parquet tables instead of executor state stores and merge each
micro-batch using regular batch plans, which pre-aggregate hot keys and split skewed joins.
"""
