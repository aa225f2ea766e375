"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames and the job that applies it to
a stored table. Operators read only the columns they need, so other columns of
the input may have any name.
"""
