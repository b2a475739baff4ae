"""Operators that turn a raw document collection into language-model training data.

Each module holds one operator with its own interface on DataFrames or
columns.  ``queries`` applies them, with production settings, to the tables of
one source folder.
"""
