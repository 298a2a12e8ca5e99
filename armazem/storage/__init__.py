"""Storage layer: folders on any Hadoop file system, Parquet datasets and keyed tables."""
