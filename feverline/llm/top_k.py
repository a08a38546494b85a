"""Exact top-k inner product search over shards, each indexed by a ball tree.

Rows are assigned to shards at random, so many identical vectors cannot cause skew. Query blocks are searched against
the shards in rounds of increasing size, and each round prunes using the kth-best scores from all earlier rounds. A
round therefore returns only a few rows per query, regardless of how many shards it covers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.llm.ball_tree import NO_SCORE, BallTree, TopKSearch
from feverline.llm.skew import with_row_id
from feverline.session import checkpoint_to_shared_folder

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
MAX_SQUARED_LENGTH = 9.2e18

_WAVE_GROWTH = 16
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embedding: Column | str, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``.

    Returns null if any component is null or non-finite, or if the scaled vector's norm is too large.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.when(_is_valid_vector(scaled), F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 8192,
    leaf_size: int = 64,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and candidates with the query's
    id are excluded. Shorter vectors are zero-padded. Rows are dropped if the id, the vector or a component is null, or
    if the squared norm reaches ``MAX_SQUARED_LENGTH``. Duplicate candidates are ranked separately, identical queries
    are deduplicated, and different queries with the same id share a ranking. ``shard_size``, ``block_size`` and
    ``leaf_size`` affect only speed and memory.
    """
    candidates = with_row_id(_filter_valid_vectors(vectors))
    queries = checkpoint_to_shared_folder(_filter_valid_vectors(queries).distinct())
    n_shards = math.ceil(candidates.count() / shard_size)
    n_blocks = math.ceil(queries.count() / block_size)
    top_k = _rank_top_k(vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), k)
    if not (n_shards and n_blocks):
        return top_k

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(),
            _to_matrix(shard["vector"].combine_chunks()),
            leaf_size,
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search_partition(batches):
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"]):
                yield _search_block(
                    BallTree.from_bytes(tree.as_py()), *block.values.flatten(), k
                )

    sharded = candidates.withColumn(
        "shard", F.pmod(F.hash("row"), F.lit(n_shards))
    ).repartition(n_shards, "shard")
    trees = checkpoint_to_shared_folder(
        sharded.groupBy("shard").applyInArrow(build_tree, "shard int, tree binary")
    )
    start_shard = 0
    while start_shard < n_shards:
        shard_ids = range(
            start_shard, min(n_shards, max(1, start_shard * _WAVE_GROWTH))
        )
        replicated_trees = trees.filter(
            F.col("shard").between(shard_ids[0], shard_ids[-1])
        ).withColumn("block", _explode_range(range(n_blocks)))
        query_blocks = _build_query_blocks(queries, top_k, k, n_blocks).withColumn(
            "shard", _explode_range(shard_ids)
        )
        hits = replicated_trees.join(
            query_blocks.hint("merge"), ["shard", "block"]
        ).mapInArrow(search_partition, _HITS_SCHEMA)
        top_k = checkpoint_to_shared_folder(
            _rank_top_k(hits.unionByName(top_k.drop("rank")), k)
        )
        start_shard = shard_ids.stop
    return top_k


def _is_valid_vector(vector: Column) -> Column:
    return (
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        < MAX_SQUARED_LENGTH
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & _is_valid_vector(F.col("vector")))


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_query_blocks(
    queries: DataFrame, top_k: DataFrame, k: int, n_blocks: int
) -> DataFrame:
    thresholds = top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    query = F.struct(
        "vec_id", "vector", F.coalesce("score", F.lit(NO_SCORE)).alias("floor")
    )
    block = F.pmod(F.hash("vec_id", "vector"), F.lit(n_blocks)).alias("block")
    return (
        queries.join(thresholds, "vec_id", "left")
        .groupBy(block)
        .agg(F.collect_list(query).alias("queries"))
    )


def _search_block(
    tree: BallTree, query_ids: pa.Array, vectors: pa.Array, thresholds: pa.Array, k: int
) -> pa.RecordBatch:
    width = tree.points.shape[1]
    result = TopKSearch(
        tree,
        query_ids.to_numpy(),
        _to_matrix(vectors, width)[:, :width],
        thresholds.to_numpy(),
        k,
    )
    indices = np.nonzero(result.scores > NO_SCORE)
    hits = {
        "query_id": query_ids.take(indices[0]),
        "vec_id": result.ids[indices],
        "score": result.scores[indices],
    }
    return pa.record_batch(hits)


def _to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
