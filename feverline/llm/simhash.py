"""Near-duplicate detection using SimHash fingerprints indexed in BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are sharded so that any two within
the radius share a shard, and shards skewed by near-duplicates are resharded on additional bits. Each shard is indexed
by BK-trees of bounded size. A tree is probed locally with its own fingerprints and broadcast to the other probes in
its shard. Each search keeps only a spanning forest of its matches, so no group is expanded into all of its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feverline.llm import bk_tree
from feverline.llm.bk_tree import BITS
from feverline.llm.components import connected_components, merge_labels
from feverline.llm.skew import with_row_id, salted_join
from feverline.llm.text import TokenStream, transform_in_chunks, lengths_to_offsets
from feverline.session import checkpoint_to_shared_folder

_SHARD_KEY = ["mask", "shard"]

# Broadcast the sizes of multi-tree shards only if there are at most this many such shards.
_MAX_BROADCAST_SHARDS = 1_000_000


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints are within a Hamming distance of ``radius``.

    Fingerprints are computed over shingles of ``shingle_words`` words.

    ``shard_size`` is the mean number of fingerprints per shard. A shard larger than ``tree_size`` is split into
    several trees, which are broadcast if all such trees total at most ``broadcast_nodes`` nodes (12 bytes each) and
    shuffled otherwise. A shard that needs more than ``crowded_trees`` trees is first resharded, if that reduces the
    number of searches. These four settings affect only speed and memory.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    shard_size: int = 256
    tree_size: int = 4096
    broadcast_nodes: int = 4_000_000
    crowded_trees: int = 16

    def fingerprint(self, text: Column | str) -> Column:
        """Return a long in which each bit is set if it is set in over half the XXH64 hashes of the text's shingles.

        A-Z is lowercased and every occurrence of a shingle counts. A text shorter than a shingle is treated as one
        shingle. A null or blank text has the fingerprint zero.
        """
        return transform_in_chunks(text, lambda: self._fingerprints, "long")

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        stream = TokenStream.of(texts)
        word_counts = np.diff(stream.first_tokens) - 1
        width = np.minimum(word_counts, self.shingle_words)
        counts = np.where(word_counts > 0, word_counts - width + 1, 0)
        bounds = lengths_to_offsets(counts)
        token_idx = np.arange(bounds[-1]) + np.repeat(
            stream.first_tokens[:-1] - bounds[:-1], counts
        )
        starts = stream.token_offsets[token_idx]
        stops = stream.token_offsets[token_idx + np.repeat(width, counts)] - 1

        data, seed = stream.data.tobytes(), self.seed
        spans = zip(memoryview(starts), memoryview(stops))
        hashes = np.fromiter(
            (xxh64_intdigest(data[start:stop], seed) for start, stop in spans),
            "<u8",
            len(token_idx),
        )
        hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
        votes = [
            np.unpackbits(doc, axis=1).sum(axis=0, dtype=np.uint32)
            for doc in np.split(hash_bytes, bounds[1:-1])
        ]
        return pa.array(
            np.packbits(np.array(votes) > counts[:, None] // 2, axis=1)
            .view("<i8")
            .ravel()
        )


def find_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Blank texts are matched like any others. The component id is null only if every id in the component is null.
    """
    components = _with_component_roots(docs.select("doc_id", "text"), simhash)
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(components, component_ids, ["root"], "row").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component, preserving all columns."""
    row_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.to_json(F.struct("doc_id")), "text"), 256)
    ).alias("identity")
    components = _with_component_roots(docs.select("doc_id", "text", row_hash), simhash)
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "identity"))
    representatives = components.groupBy("root").agg(
        first_row["identity"].alias("identity")
    )
    distinct_docs = docs.select(row_hash, F.struct("*").alias("doc")).dropDuplicates(
        ["identity"]
    )
    return distinct_docs.join(representatives, "identity", "left_semi").select("doc.*")


def find_spanning_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return edges over distinct ``fingerprint`` values with the same components as all pairs within the radius."""
    trees = checkpoint_to_shared_folder(_build_shard_trees(fingerprints, simhash))
    local_searches = trees.select("values", "parents", F.col("values").alias("probes"))
    searches = local_searches.union(
        _plan_cross_tree_searches(trees, simhash.broadcast_nodes).select(
            local_searches.columns
        )
    )

    def search_batches(batches):
        for batch in batches:
            for row in zip(*batch.columns):
                yield _build_spanning_forest(
                    *(cell.values.to_numpy() for cell in row), simhash.radius
                )

    return searches.mapInArrow(search_batches, "fingerprint long, linked long")


def block_masks(radius: int, num_shards: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    At most ``radius`` blocks of bits can differ, so each combination of all but ``radius`` blocks forms a mask. Uses
    the fewest blocks that give each mask enough bits to distinguish ``num_shards`` shards.
    """
    blocks = next(
        (
            n
            for n in range(radius + 1, BITS)
            if BITS // n * (n - radius) >= math.log2(num_shards)
        ),
        BITS,
    )
    bits = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(bits, blocks - radius)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def refine_masks(mask: int, radius: int) -> list[int]:
    """Return wider masks such that fingerprints within ``radius`` and equal under ``mask`` are equal under one."""
    free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    blocks = np.array(
        [sum(free_bits[block :: radius + 1]) for block in range(radius + 1)], np.uint64
    )
    return (blocks.view(np.int64) | mask).tolist()


def _with_component_roots(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Drop the text and add a row id, ``fingerprint`` and ``root``, the smallest fingerprint in the component."""
    hashed_df = with_row_id(
        docs.withColumn("fingerprint", simhash.fingerprint("text")).drop("text")
    )
    edges = find_spanning_edges(
        checkpoint_to_shared_folder(hashed_df.select("fingerprint").distinct()), simhash
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    joined = salted_join(hashed_df, roots, ["fingerprint"], "row", "left")
    return checkpoint_to_shared_folder(
        joined.withColumn("root", F.coalesce("root", "fingerprint"))
    )


def _build_shard_trees(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    count = max(1, fingerprints.count())
    masks = block_masks(simhash.radius, math.ceil(count / simhash.tree_size))
    masked = fingerprints.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<long>"))
    )
    sharded = _split_skewed_shards(_assign_shards(masked, count, simhash), simhash)
    partitioned = sharded.withColumn("part", F.pmod(F.hash("fingerprint"), "parts"))
    parts = partitioned.groupBy(*_SHARD_KEY, "parts", "part").agg(
        F.collect_list("fingerprint").alias("values")
    )

    @F.arrow_udf("array<int>")
    def build_parent_arrays(fingerprint_lists: pa.Array) -> pa.Array:
        parent_arrays = [
            bk_tree.build_bk_tree(cell.values.to_numpy().view(np.uint64))
            for cell in fingerprint_lists
        ]
        return pa.array(parent_arrays, pa.list_(pa.int32()))

    return parts.withColumn("parents", build_parent_arrays("values"))


def _assign_shards(
    masked: DataFrame, rows_per_mask: int, simhash: SimHash
) -> DataFrame:
    """Assign each ``fingerprint`` a ``shard`` by its bits under ``mask``, and add ``parts``, the shard's tree count."""
    masked_hash = F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask")))
    sharded = masked.withColumn(
        "shard",
        F.pmod(masked_hash, F.lit(math.ceil(rows_per_mask / simhash.shard_size))),
    )
    tree_counts = sharded.groupBy(*_SHARD_KEY).agg(
        F.ceil(F.count("*") / simhash.tree_size).alias("parts")
    )
    hot_shards = checkpoint_to_shared_folder(tree_counts.filter(F.col("parts") > 1))
    if hot_shards.count() <= _MAX_BROADCAST_SHARDS:
        joined = sharded.join(F.broadcast(hot_shards), _SHARD_KEY, "left")
    else:
        joined = salted_join(sharded, hot_shards, _SHARD_KEY, "fingerprint", "left")
    return joined.fillna({"parts": 1})


def _split_skewed_shards(sharded: DataFrame, simhash: SimHash) -> DataFrame:
    """Recursively reshard skewed shards with refined masks, as long as that at least halves their search count.

    Each fingerprint probes the trees in its shard, so the work per shard is quadratic in its size.
    """
    is_skewed = F.col("parts") > simhash.crowded_trees
    search_count = F.sum("parts").alias("searches")
    mask_stats = (
        sharded.filter(is_skewed)
        .groupBy("mask")
        .agg(F.count("*").alias("size"), search_count)
        .collect()
    )
    if not mask_stats:
        return sharded
    refinements = [
        (row.mask, refine_masks(row.mask, simhash.radius)) for row in mask_stats
    ]
    mask_lookup = F.broadcast(
        sharded.sparkSession.createDataFrame(
            refinements, "mask long, finer array<long>"
        )
    )
    masked = (
        sharded.filter(is_skewed)
        .join(mask_lookup, "mask")
        .select("fingerprint", F.explode("finer").alias("mask"))
    )
    resharded = _assign_shards(
        checkpoint_to_shared_folder(masked.distinct()),
        max(row.size for row in mask_stats),
        simhash,
    )
    if 2 * resharded.agg(search_count).first().searches > sum(
        row.searches for row in mask_stats
    ):
        return sharded
    return sharded.filter(~is_skewed).unionByName(
        _split_skewed_shards(resharded, simhash)
    )


def _plan_cross_tree_searches(trees: DataFrame, broadcast_nodes: int) -> DataFrame:
    """Pair each tree in a multi-tree shard with the values of every later tree, as a block of ``probes``."""
    part = F.col("part")
    last_part = F.col("parts") - 1
    target_trees = trees.filter(part < last_part).withColumnRenamed("part", "tree")
    probe_blocks = trees.filter(part > 0).select(
        *_SHARD_KEY, "part", F.col("values").alias("probes")
    )
    earlier_trees = F.explode(F.sequence(F.lit(0), part - 1))
    if (target_trees.agg(F.sum(F.size("values"))).first()[0] or 0) <= broadcast_nodes:
        # Probe blocks are small but CPU-heavy, so use one task per block. The check above also bounds their number.
        probes = probe_blocks.repartition(max(1, probe_blocks.count())).withColumn(
            "tree", earlier_trees
        )
        return probes.join(F.broadcast(target_trees), [*_SHARD_KEY, "tree"])
    replicated = target_trees.withColumn(
        "part", F.explode(F.sequence(F.col("tree") + 1, last_part))
    )
    return probe_blocks.withColumn("tree", earlier_trees).join(
        replicated.hint("merge"), [*_SHARD_KEY, "tree", "part"]
    )


def _build_spanning_forest(
    values: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    vertices, vertex_idx = np.unique(
        np.concatenate([values, probes]), return_inverse=True
    )
    labels = np.arange(len(vertices))
    for probe, node in bk_tree.search_within_radius(
        values.view(np.uint64), parents, probes.view(np.uint64), radius
    ):
        labels = merge_labels(labels, vertex_idx[len(values) + probe], vertex_idx[node])
    is_non_root = labels != np.arange(len(vertices))
    return pa.record_batch(
        {"fingerprint": vertices[is_non_root], "linked": vertices[labels[is_non_root]]}
    )
