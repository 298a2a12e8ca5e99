"""Exact self-join of documents on the Jaccard similarity of their word n-grams (shingles).

Each shingle set is sorted rarest first, so two similar sets must share a shingle in their short prefixes. Identical
sets are deduplicated. The distinct sets are partitioned into size-bounded *cells* that co-locate near-duplicates.
Cells are joined on their prefix shingles using the length and positional filters, and each matching pair of cells, a
*tile*, is sent to a task that joins the sets themselves using the length, positional and suffix filters. A pair of
sets belongs to only one tile, so it is verified once, and candidate pairs are never materialized as rows.

Unless documented otherwise: texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than
``n`` words has one n-gram. A null, empty or blank text has none and matches nothing. Texts may be of any length.
Every row is treated as a document, even if its id is null or duplicated, and the similarity threshold is inclusive.
Other columns are not read, and empty input produces empty output. N-grams are compared as 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.columns import row_key, unique_column_name
from armazem.llm.prefix_index import PrefixIndex
from armazem.llm.shingles import build_shingle_sets
from armazem.llm.tables import read_documents
from armazem.operators.graphs import connected_components
from armazem.operators.joins import lookup_join
from armazem.storage.datasets import materialize

CELL_SHINGLES_SETTING = "spark.armazem.llm.cellShingles"
DEFAULT_CELL_SHINGLES = 200_000

# Per-set overhead, in shingles, added when sizing cells. It bounds the number of pairs in a tile of small sets.
_SET_WEIGHT = 100


class JaccardJoin:
    """Jaccard similarity self-join. Texts are read eagerly on construction and are not reread to compute results."""

    def __init__(self, documents: DataFrame, n: int = 5, threshold: float = 0.8):
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        if n < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )
        shingled = materialize(
            build_shingle_sets(documents, n, self._threshold), "shingle-sets"
        )
        duplicates = shingled.groupBy("digest").agg(
            F.min("node").alias("first"), F.count("*").alias("copies")
        )
        duplicates = materialize(
            duplicates.filter("copies > 1").drop("copies"), "equal-sets"
        )
        self._members = lookup_join(
            shingled.drop("private", "shingles"), duplicates, ["digest"]
        ).selectExpr(
            "doc_id", "row", "size AS n_shingles", "coalesce(first, node) AS node"
        )
        sets = shingled.filter("shingles IS NOT NULL").drop("doc_id", "row")
        self._sets = sets.select("node", "private", "shingles")
        self._postings, self._cells = self._form_cells(
            self._shared_prefixes(sets, duplicates)
        )

    def membership(self) -> DataFrame:
        """Return each document's doc_id, n_shingles and ``set_id``. Identical shingle sets share a ``set_id``."""
        return self._members.selectExpr("doc_id", "n_shingles", "node AS set_id")

    def pairs(self) -> DataFrame:
        """Return each pair of distinct, similar sets once as (set_id, other_id, similarity), with set_id < other_id.

        The output is roughly quadratic in the size of a near-duplicate group. :meth:`classes` avoids enumerating it.
        """
        postings = self._cell_postings(
            self._postings.withColumn("class", F.col("node"))
        )
        return self._verify(self._matching_tiles(postings, postings), self._cells)

    def classes(self) -> DataFrame:
        """Return each document's doc_id, n_shingles and component_id, the minimum id in its connected component."""
        members = self._members_by_class()
        min_ids = members.groupBy("class").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("members")
        )
        return lookup_join(
            members, min_ids.filter("members > 1"), ["class"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, coalesce(least, doc_id)) AS component_id",
        )

    def keepers(self) -> DataFrame:
        """Return the ``row`` key of the lowest-id document in each class. Documents without words form one class."""
        min_document = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))
        return (
            self._members_by_class()
            .groupBy("class")
            .agg(min_document["row"].alias("row"))
            .select("row")
        )

    def _shared_prefixes(self, sets: DataFrame, duplicates: DataFrame) -> DataFrame:
        """Return (shingle, node, size, position) postings for the shared prefix shingles of each distinct set."""
        num, denom = self._threshold.as_integer_ratio()
        prefix = f"slice(shingles, private + 1, CAST(size * {denom - num} div {denom} + 1 - private AS int)) AS prefix"
        prefixes = lookup_join(
            sets.selectExpr("digest", "node", "size", "private", prefix),
            duplicates,
            ["digest"],
        )
        return (
            prefixes.filter("coalesce(first, node) = node")
            .selectExpr(
                "node", "size", "private", "posexplode(prefix) AS (place, shingle)"
            )
            .selectExpr("shingle", "node", "size", "private + place AS position")
        )

    def _form_cells(self, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the postings whose shingle occurs in multiple sets, and their nodes, both with an assigned ``cell``.

        A set's ``family`` is the minimum node that shares one of its prefix shingles, which is almost always the same
        for near-duplicates. Large families are hash-partitioned. The cell assignment does not affect which pairs
        match; a good one only reduces the number of tiles.
        """
        target_size = int(
            postings.sparkSession.conf.get(
                CELL_SHINGLES_SETTING, str(DEFAULT_CELL_SHINGLES)
            )
        )
        postings = materialize(postings, "prefixes")
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("node").alias("hub"), F.count("*").alias("sets")
        )
        shared_postings = lookup_join(
            postings,
            shingle_stats.filter("sets > 1").drop("sets"),
            ["shingle"],
            "inner",
        )
        nodes = shared_postings.groupBy("node", "size").agg(
            F.min("hub").alias("family"),
            F.collect_list(F.struct("shingle", "position")).alias("prefix"),
        )
        nodes = materialize(nodes, "families")
        part_counts = nodes.groupBy("family").agg(
            F.ceil(F.sum(F.col("size") + _SET_WEIGHT) / target_size).alias("parts")
        )
        cell = F.struct(
            "family",
            F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).alias("part"),
        )
        cells = lookup_join(
            nodes, materialize(part_counts.filter("parts > 1"), "parts"), ["family"]
        ).withColumn("cell", cell)
        return cells.select("node", "size", "cell", F.inline("prefix")), cells.select(
            "node", "cell"
        )

    def _cell_postings(self, postings: DataFrame) -> DataFrame:
        """Aggregate the filter bounds per shingle and cell, with the ``class`` if all the sets have the same one.

        A set's ``reach`` is the maximum size of a candidate whose first common shingle is this one, multiplied by the
        threshold's numerator: the entire required overlap must fit in the set from that position onward.
        """
        num, denom = self._threshold.as_integer_ratio()
        size_bound = (F.col("size") - F.col("position")) * (num + denom) - F.col(
            "size"
        ) * num
        return postings.groupBy("shingle", "cell").agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.max(size_bound).alias("reach"),
            F.when(F.min("class") == F.max("class"), F.min("class")).alias("class"),
        )

    def _matching_tiles(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Find cell pairs where two classes share a prefix shingle and may pass the length and positional filters."""
        num, denom = self._threshold.as_integer_ratio()

        def passes_filters(left: str, right: str) -> Column:
            return F.expr(
                f"{right}.least * {num} <= least({left}.most * {denom}, {left}.reach)"
            )

        return (
            probes.alias("a")
            .join(postings.alias("b"), "shingle")
            .filter(
                F.expr("coalesce(a.class <> b.class, true)")
                & passes_filters("a", "b")
                & passes_filters("b", "a")
            )
            .selectExpr(
                "least(a.cell, b.cell) AS low", "greatest(a.cell, b.cell) AS high"
            )
            .distinct()
        )

    def _verify(self, tiles: DataFrame, cells: DataFrame) -> DataFrame:
        """Return the similar pairs in the tiles or, if ``cells`` has a ``class``, just enough to connect classes."""
        threshold = self._threshold
        by_class = "class" in cells.columns

        def join_tile(sets: pa.Table) -> pa.Table:
            sets = sets.sort_by([("private", "ascending"), ("node", "ascending")])
            index = PrefixIndex(sets, threshold)
            ids = sets["class" if by_class else "node"].to_numpy()
            edges = index.links(sets["side"].to_numpy(), ids if by_class else None)
            left, right, overlap = np.fromiter(edges, np.dtype((np.int64, 3))).T
            return pa.table(
                {
                    "set_id": np.minimum(ids[left], ids[right]),
                    "other_id": np.maximum(ids[left], ids[right]),
                    "similarity": overlap
                    / (index.sizes[left] + index.sizes[right] - overlap),
                }
            )

        tile_cells = tiles.selectExpr(
            "low",
            "high",
            "posexplode(array_distinct(array(low, high))) AS (side, cell)",
        )
        tile_sets = tile_cells.join(cells, "cell").drop("cell").join(self._sets, "node")
        return tile_sets.groupBy("low", "high").applyInArrow(
            join_tile, "set_id long, other_id long, similarity double"
        )

    def _merge_classes(self, tiles: DataFrame, cells: DataFrame) -> DataFrame:
        """Map each ``class`` that the tiles connect to a lower one to ``merged``, the minimum in its component."""
        components = connected_components(
            self._verify(tiles, cells).select("set_id", "other_id")
        )
        return components.toDF("class", "merged")

    def _members_by_class(self) -> DataFrame:
        """Return the members with a ``class`` column, the minimum node in their connected component.

        The first pass joins each cell with itself and with its parent in a tree of the family's partitions. This
        resolves a near-duplicate group in linear time. The join on prefix shingles is then only needed for cells
        whose class for a shingle differs from that shingle's most common class.
        """
        cells, postings, members = (
            df.withColumn("class", F.col("node"))
            for df in (self._cells, self._postings, self._members)
        )
        parent = "named_struct('family', cell.family, 'part', cell.part div 2)"
        tree_tiles = cells.selectExpr(
            f"explode(array(cell, {parent})) AS low", "cell AS high"
        ).distinct()
        initial_merges = self._merge_classes(tree_tiles, cells)

        unresolved = _find_cross_cell_postings(
            self._cell_postings(_apply_class_merges(postings, initial_merges))
        )
        remaining_tiles = self._matching_tiles(
            unresolved.filter("stray"), unresolved
        ).join(tree_tiles, ["low", "high"], "left_anti")
        final_merges = self._merge_classes(
            remaining_tiles, _apply_class_merges(cells, initial_merges)
        )
        return materialize(
            _apply_class_merges(
                _apply_class_merges(members, initial_merges), final_merges
            ),
            "classes",
        )


def _apply_class_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        lookup_join(df, merges, ["class"])
        .withColumn("class", F.coalesce("merged", "class"))
        .drop("merged")
    )


def _find_cross_cell_postings(cell_postings: DataFrame) -> DataFrame:
    """Return the postings of shingles that span multiple cells and classes.

    ``stray`` flags the postings that are not known to belong to the shingle's most common class.
    """
    cell_postings = materialize(cell_postings, "cell-prefixes")
    dominant_classes = (
        cell_postings.groupBy("shingle", "class")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "class")).alias("usual"),
            F.sum("count").alias("cells"),
        )
        .filter("cells > 1 AND (usual.count < cells OR usual.class IS NULL)")
    )
    unresolved = lookup_join(cell_postings, dominant_classes, ["shingle"], "inner")
    class_mismatch = F.expr("coalesce(class <> usual.class, true) AS stray")
    return materialize(
        unresolved.select(*cell_postings.columns, class_mismatch), "contested-prefixes"
    )


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate group, preserving all columns.

    Exact duplicate rows are reduced to one, and all documents without words are treated as a single group.
    """
    row_col = unique_column_name(documents, "_row")
    retained_keys = JaccardJoin(documents, n, threshold).keepers().toDF(row_col)
    return (
        documents.withColumn(row_col, row_key())
        .dropDuplicates([row_col])
        .join(retained_keys, row_col, "left_semi")
        .drop(row_col)
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word trigram count and the minimum id in its component at similarity >= 0.9."""
    return JaccardJoin(read_documents(spark, data_dir), n=3, threshold=0.9).classes()
