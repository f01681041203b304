"""Detect large cliques of near-duplicates without enumerating their pairs.

Nodes that share oversized buckets form a candidate group (the ``crowd`` column). Its core is the set
of shingles found in a majority of its most central members. Any two sets close enough to the same
core also meet the similarity threshold with each other, so one exact comparison per member proves
that they form a clique. A poor group or core only makes the clique smaller. Nodes outside it fall
back to the usual pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.llm import minhash
from commerce_marts.llm.arrays import find_sorted_indices
from commerce_marts.llm.corpus import stored, iter_text_blocks, get_utf8_texts
from commerce_marts.llm.minhash import SimilarityConfig
from commerce_marts.operators.skew import LookupTable

BLOCK_BYTES = 512 * 1024
# Number of members per group used to compute its core by majority vote.
CORE_SAMPLE_SIZE = 9


def find_cliques(
    memberships: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each clique member's ``node``, ``clique`` (its lowest node) and ``links`` count.

    ``links`` is the number of rows that belong to the clique's other nodes. ``memberships`` has one
    row with ``node``, ``copies`` and ``row_key`` for each oversized ``bucket`` that contains the
    node. ``texts`` has the ``text`` of every ``row_key``.
    """
    groups = LookupTable.stored(
        _assign_candidate_groups(memberships), "row_key", "crowds"
    )
    members = groups.join(texts.select("row_key", "text"), "inner").dropDuplicates(
        ["node"]
    )
    members = stored(members, "crowd-texts")
    cores = LookupTable.stored(
        _compute_group_cores(members, similarity), "crowd", "cores"
    )
    near_core = stored(
        _filter_members_near_core(cores.join(members, "inner"), similarity),
        "close-members",
    )
    totals = near_core.groupBy("crowd").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("rows")
    )
    labeled = LookupTable.stored(totals, "crowd", "cliques").join(near_core, "inner")
    return labeled.select(
        "node", "clique", (F.col("rows") - F.col("copies")).alias("links")
    )


def assured_similarity(own: np.ndarray, core: np.ndarray) -> float:
    """Return a Jaccard similarity bound for the sorted shingle set ``own`` relative to ``core``.

    Two sets are at least as similar as the lower of their bounds for the same core. Their
    intersection contains the core minus what either is missing, and their union is at most the core
    plus what either adds. That ratio is the mediant of the two bounds, so it lies between them.
    """
    num_shared = np.count_nonzero(find_sorted_indices(core, own) >= 0)
    num_missing = len(core) - num_shared
    num_extra = len(own) - num_shared
    return (len(core) - 2 * num_missing) / (len(core) + 2 * num_extra)


def _assign_candidate_groups(memberships: DataFrame) -> DataFrame:
    """Assign each node to the most central node in any of its buckets.

    A node's centrality is the number of oversized buckets that contain it.
    """
    centrality = F.count("*").over(Window.partitionBy("node"))
    memberships = stored(memberships.withColumn("centrality", centrality), "seats")
    leaders = memberships.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("leader")
    )
    return (
        LookupTable.stored(leaders, "bucket", "leaders")
        .join(memberships, "inner")
        .groupBy("node", "copies", "row_key", "centrality")
        .agg(F.max("leader")["node"].alias("crowd"))
    )


def _compute_group_cores(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each group's core from the shingles of its most central members.

    Spark applies the top-k limit per partition before the shuffle, so no task gathers a whole group.
    """

    def compute_core(sample: pa.Table) -> pa.Table:
        shingle_size = similarity.shingle_words
        shingle_sets = [
            minhash.shingle_sets([text], shingle_size)[0]
            for text in get_utf8_texts(sample)
        ]
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        core = shingles[2 * counts > len(shingle_sets)].astype("<u8").tobytes()
        return pa.table({"crowd": sample["crowd"][:1], "core": [core]})

    rank = F.row_number().over(
        Window.partitionBy("crowd").orderBy(F.desc("centrality"), "node")
    )
    top_members = members.select("crowd", "text", rank.alias("place")).filter(
        F.col("place") <= CORE_SAMPLE_SIZE
    )
    return top_members.groupBy("crowd").applyInArrow(
        compute_core, "crowd long, core binary"
    )


def _filter_members_near_core(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            shingle_sets = minhash.shingle_sets(
                get_utf8_texts(block), similarity.shingle_words
            )
            cores = (np.frombuffer(core.as_py(), "<u8") for core in block["core"])
            lower_bounds = np.array(list(map(assured_similarity, shingle_sets, cores)))
            yield block.select(["node", "copies", "crowd"]).filter(
                lower_bounds >= similarity.threshold
            )

    return members.mapInArrow(filter_batches, "node long, copies long, crowd long")
