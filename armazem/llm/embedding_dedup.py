"""Find near-duplicate vectors by cosine similarity, using one HNSW graph per shard.

Exact duplicates are collapsed first. The distinct vectors are hash-partitioned into shards of bounded size, so large
clusters of near-duplicates do not cause skew. Each shard's graph is built once. Each pair of shards is then searched in
a task that returns only link counts and a spanning forest, so vector pairs are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from armazem.llm import ragged
from armazem.llm.hnsw import MAX_NEIGHBORS, Graph
from armazem.llm.shard_links import ShardPair, normalize_vectors
from armazem.llm.shipping import ship_library
from armazem.llm.tables import read_embeddings
from armazem.operators.graphs import connected_components
from armazem.operators.joins import lookup_join
from armazem.storage.datasets import materialize


def _vector_hash() -> Column:
    """Return a 128-bit hash of ``embedding``, or null if the vector cannot be normalized."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    hash_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "embedding")), 16, "0") for seed in (0, 1)
    ]
    return F.when(
        F.expr(f"{is_finite} AND exists(embedding, x -> x <> 0)"),
        F.unhex(F.concat(*hash_parts)),
    )


def _extract_unit_vectors(table: pa.Table) -> np.ndarray:
    return normalize_vectors(
        ragged.from_list_array(table["embedding"].combine_chunks())[0].reshape(
            len(table), -1
        )
    )


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` without AQE partition coalescing, since the groups cost far more than their size suggests."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _build_graphs(nodes: DataFrame, shard_rows: int) -> DataFrame:
    """Build a graph per shard, adding ``shard``, ``shards`` (the count per vector length) and per-layer ``links``."""

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        layers = Graph.build(_extract_unit_vectors(table).astype(np.float32)).layers
        node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
        links = np.concatenate(layers)[np.argsort(node_indices, kind="stable")]
        offsets = ragged.lengths_to_offsets(np.bincount(node_indices)) * links.shape[1]
        return table.append_column(
            "links", ragged.to_list_array(links.ravel(), offsets)
        )

    nodes = nodes.withColumn("length", F.size("embedding"))
    shard_counts = nodes.groupBy("length").agg(
        F.ceil(F.count("*") / shard_rows).cast("int").alias("shards")
    )
    sharded = lookup_join(nodes, materialize(shard_counts, "shard-counts"), ["length"])
    sharded = sharded.withColumn("shard", F.pmod(F.hash("key"), "shards"))
    output_schema = StructType([*sharded.schema]).add("links", ArrayType(IntegerType()))
    return _group_without_coalescing(sharded, "length", "shard").applyInArrow(
        build_shard_graph, output_schema
    )


def _load_graph(table: pa.Table, vectors: np.ndarray) -> Graph:
    links, offsets = ragged.from_list_array(table["links"].combine_chunks())
    links, levels = links.reshape(-1, 2 * MAX_NEIGHBORS), ragged.concat_ranges(
        0, np.diff(offsets) // (2 * MAX_NEIGHBORS)
    )
    return Graph(
        vectors.astype(np.float32),
        [links[levels == level] for level in range(levels.max() + 1)],
    )


def _link_shards(graphs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return the ``degree`` and component ``root`` of every linked node within each pair of shards."""

    def link_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("key", "ascending")])
        vectors = _extract_unit_vectors(table)
        nodes = table["node"].to_numpy()
        offsets = ragged.lengths_to_offsets(
            pc.value_counts(table["shard"]).field("counts").to_numpy()
        ).tolist()
        graphs = [
            _load_graph(table[start:end], vectors[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        links = ShardPair(graphs, vectors, threshold).links(
            table["copies"].to_numpy(), recall
        )
        return pa.table(
            {"node": nodes, "degree": links.degrees, "root": nodes[links.roots]}
        ).filter(links.degrees > 0)

    paired = graphs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    ).withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    return _group_without_coalescing(paired, "length", "low", "high").applyInArrow(
        link_pair, "node long, degree long, root long"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    shard_rows: int = 20_000,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding``, returning vec_id, n_links, component_id and kept for each.

    Vectors are linked only if their double-precision cosine similarity is at least ``threshold``. The search is widened
    until its audited recall reaches ``recall``. ``n_links`` is the number of other rows linked to a row,
    ``component_id`` is the minimum id in its connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, have no links. Vectors of
    different lengths are never linked. Rows with null or duplicate ids are counted, but a null id is never kept.
    Other columns are ignored, and empty input yields empty output.

    Every pair of shards is compared, which takes ``rows ** 2 / shard_rows`` searches. Choose the largest shard size
    for which two shards fit in a task's memory.
    """
    if not 0 < threshold <= 1 or shard_rows < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shard_rows positive"
        )
    ship_library()
    keyed = embeddings.select("vec_id", "embedding", _vector_hash().alias("key"))
    by_key = keyed.dropna(subset="key").groupBy("key")
    nodes = by_key.agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least"),
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    links = materialize(
        _link_shards(_build_graphs(nodes.drop("least"), shard_rows), threshold, recall),
        "vector-links",
    )

    linked = (
        nodes.join(
            links.groupBy("node").agg(F.sum("degree").alias("degree")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .selectExpr(
            "key",
            "least",
            "nvl(degree, 0) + copies - 1 AS n_links",
            "nvl(component, node) AS component",
        )
    )
    linked = materialize(linked.filter("n_links > 0"), "linked-vectors")
    component_ids = linked.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    assignments = lookup_join(linked, component_ids, ["component"]).select(
        "key", "n_links", "component_id"
    )
    return (
        lookup_join(keyed.drop("embedding"), assignments, ["key"])
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("nvl(vec_id = component_id, false)"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component id and ``kept`` flag at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))
