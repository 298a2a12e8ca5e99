"""Distribute numbered groups of similar cost evenly across partitions."""

from pyspark.sql import DataFrame, GroupedData


def group_round_robin(df: DataFrame, group_id_col: str, num_groups: int) -> GroupedData:
    """Group by an int column with values in ``[0, num_groups)``. Group counts per partition differ by at most one.

    A plain ``groupBy`` hash-partitions the ids, which leaves some tasks idle and gives others several times their share.
    AQE would also coalesce partitions by byte size, which is a poor proxy for their compute cost.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        min(num_groups, shuffle_partitions), group_id_col
    ).groupBy(group_id_col)
