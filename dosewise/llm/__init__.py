"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame. Operators
read the columns they are told to (``doc_id`` and ``text`` by default), keep every row and
process whole texts. ``jobs`` applies them to stored tables.
"""
