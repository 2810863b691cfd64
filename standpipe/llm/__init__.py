"""Operators that prepare a text corpus for training a language model.

They take *documents*: a DataFrame with ``doc_id``, ``text`` and any additional columns. Nothing
else in the library depends on this package.
"""
