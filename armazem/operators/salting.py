"""Key salting to spread the hot keys of a join across tasks.

A hot key's rows are split into salt buckets (``lanes``), and matching rows on the other side are replicated to
every bucket. Sampling only affects how work is distributed; results are the same for any bucket assignment.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.schemas import quote_name

SAMPLE_SETTING = "spark.armazem.hotKeySample"
DEFAULT_SAMPLE_FRACTION = 0.01

# Any key beyond this limit has under 0.1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 1000

# Salt buckets can hash to the same task, so each is sized to a fraction of the average task's rows.
_SALT_BUCKETS_PER_TASK = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than an average shuffle partition. ``lanes`` maps each key hash to its salt bucket count."""

    keys: Sequence[str]
    lanes: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample. Only the key columns are read, and null is treated as a regular key."""
        conf = df.sparkSession.conf
        num_tasks = int(conf.get("spark.sql.shuffle.partitions"))
        sample = df.select(*keys).sample(
            float(conf.get(SAMPLE_SETTING, str(DEFAULT_SAMPLE_FRACTION))), seed=0
        )
        counts = sample.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
        top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
        total = top_counts.pop(None, 0)
        hot_counts = {
            key: n for key, n in top_counts.items() if n > max(1, total / num_tasks)
        }
        # Cap the bucket count at the row count so a key's replicated rows never outnumber its join output.
        return cls(
            keys,
            {
                key: min(n, _SALT_BUCKETS_PER_TASK * num_tasks * n // total)
                for key, n in hot_counts.items()
            },
        )

    def lane_count(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        key_hash = F.xxhash64(*self.keys)
        bucket_counts = F.from_json(F.lit(json.dumps(self.lanes)), "map<string,int>")
        return F.when(
            key_hash.isin(*self.lanes), bucket_counts[key_hash.cast("string")]
        ).otherwise(1)

    def one_lane(self, df: DataFrame) -> Column:
        """Return each row's salt bucket. The salt is deterministic, so a retried task assigns the same buckets."""
        hash_cols = [
            quote_name(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return F.pmod(F.hash(*hash_cols, F.spark_partition_id()), self.lane_count())

    def every_lane(self) -> Column:
        """Return a generator expression that replicates a row to every salt bucket of its key."""
        return F.explode(F.sequence(F.lit(0), self.lane_count() - 1))
