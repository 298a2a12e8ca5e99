from collections import Counter

import numpy as np
import pyarrow as pa

from armazem.llm.embedding_dedup import find_near_duplicate_vectors
from armazem.llm.hnsw import Graph
from armazem.llm.shard_links import BEAM_WIDTHS, ShardPair, normalize_vectors
from tests.llm.corpus import find_connected_components, add_conflicting_columns
from tests.support import collect_row_counts


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_vectors_with_duplicates(seed, num_base_vectors):
    """Generate random vectors, pairs above and below the threshold, a dense cluster, exact duplicates and a chain."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(num_base_vectors, 48))
    noisy_copies = base[:150] + rng.normal(size=(150, 48)) * rng.uniform(
        0.1, 0.4, (150, 1)
    )
    dense_cluster = base[150] + rng.normal(size=(num_base_vectors // 2, 48)) * 0.2
    chain = [
        np.cos(angle) * base[151] + np.sin(angle) * base[152]
        for angle in np.arange(0.2, 3, 0.2)
    ]
    return rng.permutation(
        np.vstack(
            [base, noisy_copies, dense_cluster, base[140:160], base[140:160], chain]
        )
    )


def brute_force_adjacency_matrix(vectors):
    unit_vectors = normalize_vectors(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_degrees_and_components_across_shards_match_brute_force(spark, as_if_large):
    vectors = generate_vectors_with_duplicates(1, 1200)
    adjacency = brute_force_adjacency_matrix(vectors)
    expected_components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    rows = sorted(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, enumerate(vectors.tolist())), shard_rows=700
        ).collect()
    )
    actual_degrees = np.array([row.n_links for row in rows])
    expected_degrees = adjacency.sum(1)
    assert (actual_degrees <= expected_degrees).all()
    assert (
        actual_degrees[expected_degrees > 0] / expected_degrees[expected_degrees > 0]
    ).mean() >= 0.98
    assert all(
        expected_components[row.component_id] == expected_components[row.vec_id]
        for row in rows
    )
    assert (
        np.mean([row.component_id == expected_components[row.vec_id] for row in rows])
        >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_low_recall_widens_beam_then_falls_back_to_exact_search():
    unit_vectors = normalize_vectors(generate_vectors_with_duplicates(2, 1500))
    graph = Graph.build(unit_vectors.astype(np.float32))
    expected_degrees = brute_force_adjacency_matrix(unit_vectors).sum(1)

    def search_pruned_graph(max_degree):
        layers = [
            np.where(np.arange(layer.shape[1]) < max_degree, layer, -1)
            for layer in graph.layers
        ]
        return ShardPair([Graph(graph.vectors, layers)], unit_vectors, 0.95).links(
            np.ones(len(unit_vectors), int), 0.9
        )

    full_result, sparse_result, edgeless_result = map(search_pruned_graph, (32, 12, 0))
    assert len(graph.layers) > 1
    assert full_result.beam == BEAM_WIDTHS[0] < sparse_result.beam
    assert (
        sparse_result.degrees[expected_degrees > 0]
        / expected_degrees[expected_degrees > 0]
    ).mean() >= 0.9
    assert edgeless_result.beam is None
    assert (edgeless_result.degrees == expected_degrees).all()


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    cases = [
        (vec_id, vector, 0, vec_id, True)
        for vec_id, vector in enumerate(invalid_vectors)
    ] + [
        (20, [1.0, 0.0], 4, 20, True),
        (21, [1e300, 1e299], 4, 20, False),
        (22, [1e-300, 0.0], 4, 20, False),
        (22, [1e-300, 0.0], 4, 20, False),
        (None, [1.0, 0.0], 4, 20, False),
        (23, [-1.0, 0.0], 0, 23, True),
        (24, [1.0, 0.0, 0.0], 0, 24, True),
        (25, [2.0], 1, 25, True),
        (26, [3.0], 1, 25, False),
    ]
    embeddings_df = add_conflicting_columns(
        create_embeddings_df(spark, [case[:2] for case in cases]), "key", "kept", "node"
    )
    assert collect_row_counts(find_near_duplicate_vectors(embeddings_df)) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
