"""A retail data lake on PySpark: ingestion, consolidation, catalog, reporting and maintenance."""

__version__ = "0.1.0"
