"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
whole table under a root path.  Nothing else in the library imports them.
"""
