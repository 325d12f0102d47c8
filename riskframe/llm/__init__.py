"""Operators that prepare text for training language models.

Every operator takes a DataFrame with an id and a text column, reads whole texts, and returns a
DataFrame.  Nothing else in the library imports this package.
"""
