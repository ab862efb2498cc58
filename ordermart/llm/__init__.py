"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read only
the columns listed in their docstrings, so other columns may have any name. Reports return a fixed
schema; filters preserve the input columns.
"""
