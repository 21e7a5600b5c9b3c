"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Each operator reads the columns it documents,
and its output columns overwrite any input columns with the same names.
"""
