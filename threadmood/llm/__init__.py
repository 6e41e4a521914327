"""Operators that turn a table of raw documents into training data for language models.

Each takes a DataFrame with `doc_id` and `text`; see `documents` for how null, duplicate and
malformed rows are handled. Nothing else in the library depends on this package.
"""
