"""Register folders as tables in the Spark catalog and query them with SQL."""
