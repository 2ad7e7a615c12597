"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out). ``jobs`` applies the operators to a warehouse folder's tables.
"""
