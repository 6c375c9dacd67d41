"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` (or ``pages``) table and
the query that applies it to a folder of tables.
"""
