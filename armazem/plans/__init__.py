"""Read-only report queries. On large tables, some sample their keys first.

Each report consists of a DataFrame transformation and an entry point that runs it on a data directory.
"""
