"""Data-parallel NumPy model training on Spark: train replicas on bounded-size shards and average their weights."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.groups import group_round_robin
from armazem.llm.shipping import ship_library

# Number of groups for partial aggregation, so that no single task receives every replica's weights.
_FAN_IN = 64


def train_and_average_replicas(
    df: DataFrame,
    num_replicas: int,
    train_fn: Callable[[pa.Table], tuple[np.ndarray, int]],
) -> np.ndarray | None:
    """Run ``train_fn`` on each ``replica``'s rows and return the averaged weights, or ``None`` for empty input.

    Replicas are numbered from 0. ``train_fn`` returns the model weights and the number of training examples, which
    must be positive and is used to weight the average.
    """

    def train_replica(shard: pa.Table) -> pa.Table:
        weights, num_examples = train_fn(shard)
        return pa.table(
            {
                "replica": shard["replica"][:1],
                "weights": [weights],
                "examples": [float(num_examples)],
            }
        )

    ship_library()
    shards = group_round_robin(
        df.withColumn("replica", F.col("replica").cast("int")), "replica", num_replicas
    )
    replica_weights = shards.applyInArrow(
        train_replica, "replica int, weights array<float>, examples double"
    )
    agg_exprs = Summarizer.mean(F.col("weights"), F.col("examples")).alias(
        "weights"
    ), F.sum("examples").alias("examples")
    partial_means = (
        replica_weights.withColumn("weights", array_to_vector("weights"))
        .groupBy(F.col("replica") % _FAN_IN)
        .agg(*agg_exprs)
    )
    result_rows = partial_means.groupBy(F.lit("all")).agg(*agg_exprs).collect()
    return result_rows[0].weights.toArray().astype(np.float32) if result_rows else None


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates a flat weight array in place."""

    def __init__(self, weights: np.ndarray, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimization step using the loss gradient."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_corrected_lr = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._weights -= (
            bias_corrected_lr * self._mean / (np.sqrt(self._square) + self._epsilon)
        )
