"""Domain-agnostic DataFrame operators: joins, row selection, windows and graph traversals.

All return exact results, and none assumes that a group fits in a single task.
"""
