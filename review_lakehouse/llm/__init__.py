"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator treats null
text as empty and never truncates it. It either adds columns to its input, overwriting any with the same
names, or returns only the id and its own output columns.
"""
