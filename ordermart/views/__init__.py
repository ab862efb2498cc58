"""Diagnostic views that each apply a single mart rule to a full source table.

Use them to debug a staged line by inspecting one filter, lookup or correction in isolation.
They use the same expressions and operators as the pipeline stages.
"""
