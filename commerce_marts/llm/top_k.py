"""Exact top-k maximum inner product search, using cover trees over both queries and candidates.

The top level of the candidate tree is distributed across the cluster: each row is assigned to the
cell of its nearest epsilon-net centre, and cells are hash-partitioned into shards of bounded size.
A query first searches one shard of its highest-scoring (home) cell. The k-th score found there is
a threshold that prunes every cell whose upper bound, based on its covering radius, is lower. Only
the remaining shards are searched. Each task handles one shard and a bounded block of queries.

Pruning requires data of low intrinsic dimension. Otherwise the search is still exact and uses
bounded memory, but it scores every query against every row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.llm.arrays import concat_ranges, run_indices
from commerce_marts.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    euclidean_distances,
    build_epsilon_net,
    point_score_bounds,
)
from commerce_marts.session import materialize

SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 4096
MAX_CELLS = 1024
CELLS_PER_FULL_SHARD = 2
# Approximate number of rows sampled per cell when selecting centres.
SAMPLE_ROWS_PER_CELL = 16

_CELL_ASSIGNMENT_SCHEMA = "vec_id long, vector array<long>, width long, cell long, distance double, length double"
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the element-wise floor of ``embedding`` times ``scale``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        F.forall(components, lambda x: F.abs(x) < math.inf)
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id or vector are dropped.
    Missing components are treated as 0, and scores saturate on 64-bit overflow. Duplicate
    candidates are kept, while queries are deduplicated by id, keeping the smallest vector. The
    result is empty if either input is empty.
    """
    is_valid = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries = queries.filter(is_valid).groupBy(F.col("vec_id").alias("query_id"))
    queries = queries.agg(F.min("vector").alias("vector"))
    index = _CellIndex(candidates.select("vec_id", "vector"), shard_rows)
    if index.is_empty:
        return _rank_top_k(
            candidates.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        )

    queries = materialize(
        queries.withColumn("home", index.home(F.col("vector"))), "queries"
    )
    first_pass_queries = queries.withColumns(
        {"cells": F.array("home"), "floor": F.lit(None).cast("long")}
    )
    first_pass_matches = materialize(
        _search_cells(first_pass_queries, index, k, block_queries, first_visit=True),
        "first-found",
    )

    thresholds = first_pass_matches.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    queries_with_threshold = queries.join(thresholds, "query_id", "left")
    candidate_cells = index.in_reach(F.col("vector"), F.col("floor"))
    second_pass_queries = materialize(
        queries_with_threshold.withColumn("cells", candidate_cells), "visits"
    )
    return _rank_top_k(
        first_pass_matches.union(
            _search_cells(
                second_pass_queries, index, k, block_queries, first_visit=False
            )
        ),
        k,
    )


class _CellIndex:
    """Top level of the candidate tree. ``rows`` holds each candidate with its cell and shard."""

    def __init__(self, candidates: DataFrame, shard_rows: int):
        centres = _select_centres(candidates, shard_rows)
        assignments = materialize(
            candidates.mapInArrow(
                partial(_assign_cells, centres), _CELL_ASSIGNMENT_SCHEMA
            ),
            "cells",
        )
        aggregates = F.count("*"), F.max("width"), F.max("distance"), F.max("length")
        cell_stats = np.zeros((len(centres), len(aggregates)))
        for cell, *values in assignments.groupBy("cell").agg(*aggregates).collect():
            cell_stats[cell] = values
        counts, widths, radii, max_norms = cell_stats.T
        self.width = max(int(widths.max()), 1)
        self.is_empty = not counts.any()
        self._balls = (_pad_centres(centres, self.width), radii, max_norms)
        self._filled = counts > 0
        self.shard_count = _lookup_by_cell(np.ceil(counts / shard_rows))
        # Downcast when safe to make the shuffle and sort cheaper. The norm bounds every component.
        vector = F.col("vector").cast(
            "array<short>" if max_norms.max() < 2**15 else "array<long>"
        )
        self.rows = assignments.select("vec_id", vector, "cell").withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), self.shard_count)
        )

    def __len__(self) -> int:
        return len(self._filled)

    def home(self, vector: Column) -> Column:
        """Return the non-empty cell whose centre has the highest inner product with the query."""
        width = self.width
        centres = self._balls[0]
        non_empty = self._filled

        @F.arrow_udf("long")
        def best_cell(vectors: pa.Array) -> pa.Array:
            scores = _to_matrix(vectors, width) @ centres.T
            return pa.array(np.where(non_empty, scores, -np.inf).argmax(axis=1))

        return best_cell(vector)

    def in_reach(self, vector: Column, threshold: Column) -> Column:
        """Return the cells that may contain a row scoring at least ``threshold`` for the query."""
        width = self.width
        balls = self._balls
        non_empty = self._filled

        @F.arrow_udf("array<long>")
        def candidate_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            queries = zip(
                _to_matrix(vectors, width), thresholds.fill_null(NO_SCORE).to_numpy()
            )
            cell_masks = (
                point_score_bounds(query, *balls) >= min_score
                for query, min_score in queries
            )
            cells = [np.flatnonzero(non_empty & mask) for mask in cell_masks]
            return pa.array(cells, pa.list_(pa.int64()))

        return candidate_cells(vector, threshold)


def _select_centres(candidates: DataFrame, shard_rows: int) -> np.ndarray:
    """Build an epsilon-net from a fixed-fraction sample, which scales without a row count."""
    id_hash = F.xxhash64("vec_id")
    sampled_rows = candidates.filter(
        F.pmod(id_hash, shard_rows) < CELLS_PER_FULL_SHARD * SAMPLE_ROWS_PER_CELL
    )
    sample = (
        sampled_rows.orderBy(id_hash)
        .limit(MAX_CELLS * SAMPLE_ROWS_PER_CELL)
        .toArrow()
        .drop_null()
    )
    if not len(sample):
        return np.zeros((1, 1))
    max_centres = math.ceil(len(sample["vec_id"].unique()) / SAMPLE_ROWS_PER_CELL)
    points = _to_matrix(
        sample["vector"], _vector_widths(sample["vector"]).max(initial=1)
    ).astype(np.float64)
    return points[build_epsilon_net(points, 0, max_centres)[0]]


def _assign_cells(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each row's width, nearest centre, distance to it and norm, dropping rows with nulls."""
    for batch in map(pc.drop_null, batches):
        widths = _vector_widths(batch["vector"])
        centres = _pad_centres(centres, widths.max(initial=centres.shape[1]))
        vectors = _to_matrix(batch["vector"], centres.shape[1]).astype(np.float64)
        cell_ids = (np.square(centres).sum(axis=1) - 2 * vectors @ centres.T).argmin(
            axis=1
        )
        new_columns = (
            widths,
            cell_ids,
            euclidean_distances(vectors, centres[cell_ids]),
            np.linalg.norm(vectors, axis=1),
        )
        column_names = [*batch.column_names, "width", "cell", "distance", "length"]
        yield pa.record_batch([*batch.columns, *new_columns], column_names)


def _search_cells(
    queries: DataFrame, index: _CellIndex, k: int, block_queries: int, first_visit: bool
) -> DataFrame:
    """Search each query's ``cells``: home shard 0 if ``first_visit``, otherwise all other shards."""
    probes = queries.withColumn("cell", F.explode("cells")).drop("cells")
    blocks_per_cell = np.zeros(len(index))
    for cell, query_count in probes.groupBy("cell").count().collect():
        blocks_per_cell[cell] = math.ceil(query_count / block_queries)
    block_count = _lookup_by_cell(blocks_per_cell)
    width = index.width
    candidates = index.rows

    probes = probes.withColumn("block", F.pmod(F.xxhash64("query_id"), block_count))
    if first_visit:
        probes = probes.withColumn("shard", F.lit(0).cast("long"))
        candidates = candidates.filter("shard = 0")
    else:
        probes = probes.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), index.shard_count - 1))
        )
        probes = probes.filter("cell != home OR shard != 0")
    candidates = candidates.filter(block_count > 0)
    candidates = candidates.withColumn(
        "block", F.explode(F.sequence(F.lit(0), block_count - 1))
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty(0, np.int64)] * 3
        if len(query_block) and len(shard):
            query_ids = query_block["query_id"].to_numpy()
            search = DualTreeSearch(
                query_ids,
                _to_matrix(query_block["vector"], width),
                query_block["floor"].fill_null(NO_SCORE).to_numpy(),
                shard["vec_id"].to_numpy(),
                _to_matrix(shard["vector"], width),
                k,
            ).run()
            match_indices = np.nonzero(search.scores != NO_SCORE)
            matches = [
                query_ids[match_indices[0]],
                search.ids[match_indices],
                search.scores[match_indices],
            ]
        return pa.table(matches, ["query_id", "vec_id", "score"])

    group_keys = ["cell", "shard", "block"]
    return (
        probes.groupBy(*group_keys)
        .cogroup(candidates.groupBy(*group_keys))
        .applyInArrow(search_shard, _MATCH_SCHEMA)
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _lookup_by_cell(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{int(value)}L' for value in values)})[cell]")


def _vector_widths(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(vectors), np.int64)


def _pad_centres(centres: np.ndarray, width: int) -> np.ndarray:
    return np.pad(centres, ((0, 0), (0, width - centres.shape[1])))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to a matrix, zero-padding or truncating each row to ``width``.

    Truncation is safe because the dropped components would only be multiplied by zero.
    """
    if (_vector_widths(vectors) == width).all():
        return np.asarray(pc.list_flatten(vectors).fill_null(0)).reshape(-1, width)
    vectors = pc.list_slice(vectors, 0, width)
    lengths = _vector_widths(vectors)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[run_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).fill_null(0)
    return matrix
