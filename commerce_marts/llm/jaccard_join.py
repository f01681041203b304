"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed into one node. Nodes that share a MinHash band
go to the same LSH bucket, and large buckets are split into tiles of bounded size. Tiles are
processed in two passes: the first prunes candidate pairs using signatures only, and the second
verifies the remaining pairs exactly, loading text only for their nodes. Pairs are never shuffled.
Each task emits only each node's link count and one edge connecting the node to its component.

Buckets that span multiple tiles are first searched for a clique, whose members are provably all
similar to each other. Clique members are then compared only with nodes outside the clique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commerce_marts.llm import minhash
from commerce_marts.llm.arrays import (
    find_equal_runs,
    concat_ranges,
    run_offsets,
    sum_by_group,
)
from commerce_marts.llm.cliques import find_cliques
from commerce_marts.llm.components import connected_components
from commerce_marts.llm.corpus import (
    apply_keep_decisions,
    first_by_id,
    materialize_with_row_number,
    row_key,
    stored,
    iter_text_blocks,
    text_or_empty,
    get_utf8_texts,
)
from commerce_marts.llm.minhash import SimilarityConfig
from commerce_marts.operators.skew import LookupTable

BLOCK_BYTES = 512 * 1024
# A tile compares two parts of a bucket. These are approximate size limits for each part.
MAX_PART_NODES = 1024
MAX_PART_CHARS = 4 * 1024**2
PAIR_BATCH_SIZE = 256 * 1024

# Tile sides: a one-part tile is self-joined; a two-part tile joins its first part to its second.
_ONLY, _FIRST, _SECOND = 0, 1, 2


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_nodes: int = MAX_PART_NODES,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster and mark the one row to keep per cluster.

    Returns ``doc_id``, ``class_id``, ``class_size``, ``n_links``, ``kept`` and ``row_key``.
    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates.
    A cluster is a connected component of these links. Its smallest id is the ``class_id``, and that
    row is ``kept``.

    Texts are split on ASCII whitespace with A-Z lowercased, and are never truncated. A text shorter
    than a shingle counts as one shingle, so null, empty and blank texts are duplicates of each
    other, as are identical rows. A row with a null id is kept only if all ids in its cluster are
    null. Other columns are ignored, and empty input gives empty output. ``part_nodes`` affects only
    the execution plan, not the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        text_or_empty().alias("text"),
    )
    doc_signatures = materialize_with_row_number(
        _compute_signatures(texts, similarity), "signatures"
    )
    nodes = doc_signatures.groupBy("shingles").agg(
        F.count("*").alias("copies"),
        first_by_id().alias("leader"),
        F.max("chars").alias("chars"),
        F.first("signature").alias("signature"),
    )
    nodes = stored(nodes.withColumn("node", F.col("leader.row_number")), "shingle-sets")

    node_attrs = nodes.select("node", "copies", "chars", "signature", "leader.row_key")
    buckets = _sizes(_explode_lsh_bands(node_attrs, similarity), "bucket")
    buckets = stored(buckets.filter("nodes > 1"), "buckets")
    cliques = _find_large_bucket_cliques(
        node_attrs, buckets, texts, similarity, part_nodes
    )
    node_attrs = node_attrs.join(cliques.drop("links"), "node", "left")
    tile_members = _assign_tiles(node_attrs, buckets, similarity, part_nodes).join(
        node_attrs.drop("chars"), "node"
    )
    tile_members = tile_members.withColumn("clique", F.coalesce("clique", "node"))
    candidates = stored(
        _apply_per_tile(
            tile_members, partial(_prune_candidates, similarity), tile_members.schema
        ),
        "unsettled",
    )
    links = _apply_per_tile(
        _with_texts(candidates, texts),
        partial(_verify_candidates, similarity),
        "node long, links long, tied_to long",
    )
    links = links.unionByName(cliques.withColumnRenamed("clique", "tied_to"))
    is_singleton = F.col("class_size").isNull()
    return _with_classes(doc_signatures, nodes, stored(links, "links")).select(
        "doc_id",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("class_id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (is_singleton | (F.col("row_number") == F.col("kept_row"))).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the one row per cluster that :func:`mark_near_duplicates` keeps, with all columns."""
    return apply_keep_decisions(docs, mark_near_duplicates(docs, similarity))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with its length, a digest of its ``shingles`` and its MinHash ``signature``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            shingle_sets = minhash.shingle_sets(
                get_utf8_texts(block), similarity.shingle_words
            )
            signatures = [
                row.tobytes()
                for row in minhash.signatures(shingle_sets, similarity.values)
            ]
            yield (
                block.drop_columns("text")
                .append_column(
                    "shingles", pa.array(map(xxhash.xxh3_128_hexdigest, shingle_sets))
                )
                .append_column("signature", pa.array(signatures))
            )

    return texts.withColumn("chars", F.octet_length("text")).mapInArrow(
        hash_batches,
        "doc_id long, row_key string, chars int, shingles string, signature binary",
    )


def _explode_lsh_bands(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and LSH ``band``, with the node's ``bucket`` in that band."""
    band_bytes = similarity.band_values * minhash.VALUE_BYTES
    bucket_exprs = ", ".join(
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    return nodes.selectExpr(
        "*", f"posexplode(array({bucket_exprs})) AS (band, bucket)"
    ).drop("signature")


def _sizes(banded_nodes: DataFrame, *keys: str) -> DataFrame:
    return banded_nodes.groupBy(*keys).agg(
        F.count("*").alias("nodes"), F.sum("chars").alias("chars")
    )


def _parts(node_count: Column, char_count: Column, part_nodes: int) -> Column:
    return F.ceil(F.greatest(node_count / part_nodes, char_count / MAX_PART_CHARS))


def _find_large_bucket_cliques(
    nodes: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    part_nodes: int,
) -> DataFrame:
    """Find cliques among the nodes of buckets that are too large for a single tile."""
    large_buckets = buckets.filter(
        _parts(F.col("nodes"), F.col("chars"), part_nodes) > 1
    )
    large_buckets = LookupTable(large_buckets.select("bucket"), "bucket")
    if not large_buckets.size_in_bytes:
        return nodes.selectExpr("node", "node AS clique", "0L AS links").limit(0)
    return find_cliques(
        large_buckets.join(_explode_lsh_bands(nodes, similarity), "left_semi"),
        texts,
        similarity,
    )


def _assign_tiles(
    nodes: DataFrame, buckets: DataFrame, similarity: SimilarityConfig, part_nodes: int
) -> DataFrame:
    """Return one row for each node and each tile it belongs to.

    A bucket's largest clique is split into inner parts and its other nodes into outer parts. Inner
    parts are compared only with outer parts.
    """
    banded_nodes = _explode_lsh_bands(nodes, similarity)
    largest_cliques = (
        _sizes(banded_nodes.filter("clique IS NOT NULL"), "bucket", "clique")
        .groupBy("bucket")
        .agg(F.max(F.struct("nodes", "chars", "clique")).alias("largest"))
    )
    inner_nodes = F.zeroifnull("largest.nodes")
    inner_chars = F.zeroifnull("largest.chars")
    outer_nodes = F.col("nodes") - inner_nodes
    outer_chars = F.col("chars") - inner_chars
    layouts = buckets.join(largest_cliques, "bucket", "left").select(
        "bucket",
        F.col("largest.clique").alias("inner_clique"),
        _parts(inner_nodes, inner_chars, part_nodes).alias("inner_parts"),
        _parts(outer_nodes, outer_chars, part_nodes).alias("outer_parts"),
    )
    layouts = LookupTable.stored(layouts.filter("outer_parts > 0"), "bucket", "layouts")

    inner_parts = F.col("inner_parts")
    outer_parts = F.col("outer_parts")
    node_hash = F.xxhash64("node")
    is_inner = F.col("clique") == F.col("inner_clique")
    own_part = F.when(is_inner, outer_parts + F.pmod(node_hash, inner_parts)).otherwise(
        F.pmod(node_hash, outer_parts)
    )
    paired_parts = F.sequence(
        F.lit(0), F.when(is_inner, outer_parts).otherwise(outer_parts + inner_parts) - 1
    )
    tile_members = layouts.join(banded_nodes, "inner").select(
        "bucket",
        "band",
        "node",
        own_part.alias("own"),
        F.explode(paired_parts).alias("other"),
    )
    own_part = F.col("own")
    other_part = F.col("other")
    return tile_members.select(
        F.xxhash64(
            "bucket", F.least(own_part, other_part), F.greatest(own_part, other_part)
        ).alias("tile"),
        F.when(own_part < other_part, _FIRST)
        .when(own_part > other_part, _SECOND)
        .otherwise(_ONLY)
        .alias("side"),
        "band",
        "node",
    )


def _with_texts(tile_members: DataFrame, texts: DataFrame) -> DataFrame:
    required_keys = LookupTable.stored(
        tile_members.select("row_key").distinct(), "row_key", "needed"
    )
    unique_texts = (
        required_keys.join(texts, "left_semi")
        .groupBy("row_key")
        .agg(F.first("text").alias("text"))
    )
    return tile_members.join(unique_texts, "row_key")


def _apply_per_tile(
    tile_members: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete tiles, amortizing overhead across small tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            last_tile_start = find_equal_runs(table["tile"].to_numpy())[0][-1]
            if last_tile_start:
                yield from func(table.slice(0, last_tile_start))
            buffered = table.slice(last_tile_start).to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered))

    return (
        tile_members.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )


def _iter_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of candidate pairs that pass signature pruning.

    Pairs within a clique are skipped, and each pair is emitted only for its first matching band.
    """
    side, band, clique = (tiles[name].to_numpy() for name in ("side", "band", "clique"))
    starts, sizes = find_equal_runs(tiles["tile"].to_numpy())
    ends = np.repeat(starts + sizes, sizes)
    second_side_counts = np.repeat(np.add.reduceat(side == _SECOND, starts), sizes)
    row_indices = np.arange(len(tiles))
    pair_counts = np.select(
        [side == _ONLY, side == _FIRST], [ends - row_indices - 1, second_side_counts], 0
    )

    signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), "<u2")
    signatures = signatures.reshape(len(tiles), -1)
    band_keys = minhash.hash_bands(signatures, similarity)
    for start, length in zip(
        *find_equal_runs(run_offsets(pair_counts) // PAIR_BATCH_SIZE)
    ):
        batch_rows = row_indices[start : start + length]
        left = np.repeat(batch_rows, pair_counts[batch_rows])
        right = concat_ranges(
            ends[batch_rows] - pair_counts[batch_rows], pair_counts[batch_rows]
        )
        is_cross_clique = clique[left] != clique[right]
        left, right = minhash.filter_first_band_matches(
            band_keys, left[is_cross_clique], right[is_cross_clique], band
        )
        yield minhash.prune_pairs_by_signature(signatures, left, right, similarity)


def _prune_candidates(
    similarity: SimilarityConfig, tiles: pa.Table
) -> list[pa.RecordBatch]:
    """Return the tile members that appear in at least one pair needing exact verification."""
    is_paired = np.zeros(len(tiles), bool)
    for left, right in _iter_candidate_pairs(similarity, tiles):
        is_paired[left] = is_paired[right] = True
    return tiles.filter(is_paired).to_batches()


def _verify_candidates(
    similarity: SimilarityConfig, tiles: pa.Table
) -> list[pa.RecordBatch]:
    """Verify pairs exactly; return each linked node's link count and its component's minimum node."""
    copies = tiles["copies"].to_numpy()
    node_ids = tiles["node"].to_numpy()
    starts, sizes = find_equal_runs(tiles["tile"].to_numpy())
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    cached_tile, shingle_sets = None, []
    for left, right in _iter_candidate_pairs(similarity, tiles):
        tile_indices = np.searchsorted(starts, left, side="right") - 1
        is_link = np.zeros(len(left), bool)
        for offset, length in zip(*find_equal_runs(tile_indices)):
            tile = tile_indices[offset]
            pairs = slice(offset, offset + length)
            if tile != cached_tile:
                texts = get_utf8_texts(tiles.slice(starts[tile], sizes[tile]))
                cached_tile = tile
                shingle_sets = minhash.shingle_sets(texts, similarity.shingle_words)
            jaccard = minhash.jaccard_similarity(
                shingle_sets, left[pairs] - starts[tile], right[pairs] - starts[tile]
            )
            is_link[pairs] = jaccard >= similarity.threshold
        left, right = left[is_link], right[is_link]
        link_counts += sum_by_group(
            left, copies[right], len(link_counts)
        ) + sum_by_group(right, copies[left], len(link_counts))
        roots = _merge_groups(roots, left, right)
    min_node_ids = node_ids.copy()
    np.minimum.at(min_node_ids, roots, node_ids)
    result = pa.table(
        {"node": node_ids, "links": link_counts, "tied_to": min_node_ids[roots]}
    )
    return result.filter(link_counts > 0).to_batches()


def _merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each pair. ``roots`` maps each row to its component's first row."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _with_classes(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the cluster columns and link count to each row, leaving them null for singletons."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        nodes.join(degrees, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(connected_components(links.select("node", "tied_to")), "node", "left")
        .select(
            "shingles",
            "copies",
            "leader",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
    )
    members = LookupTable.stored(members, "shingles", "members")
    survivor = F.min("leader")
    clusters = members.table.groupBy("root").agg(
        survivor["doc_id"].alias("class_id"),
        survivor["row_number"].alias("kept_row"),
        F.sum("copies").alias("class_size"),
    )
    return LookupTable.stored(clusters, "root", "classes").join(
        members.join(rows, "left"), "left"
    )
