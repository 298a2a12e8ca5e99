"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenization and sharding.

Operators take and return DataFrames. Unless documented otherwise, they read the ``doc_id`` and ``text`` columns,
treat each row as a separate document, and overwrite input columns that have the same name as an output column.
Nothing else in the library depends on this package.
"""
