"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Row-wise operators add their columns to the input, replacing any
of the same name. Operators that compare rows return the id and their own columns, one row per input row. Each
docstring describes how nulls, empty strings and duplicates are handled. Texts are never truncated, and an empty
input produces an empty result.
"""
