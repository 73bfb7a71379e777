"""Exact top-k inner product search, using one KD-tree per vector shard.

Queries are processed in blocks. Each block first searches a single shard, then uses each query's
k-th result as a lower bound for the remaining shards. Those shards prune bounding boxes that
cannot beat the bound and return only vectors that do.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from lendlens.llm.corpus import deduplicate_by_key
from lendlens.llm.kernels.kd_tree import LEAF_ROWS, NO_ID, NO_SCORE, KDTree
from lendlens.sources.scratch import checkpoint

QUANTISATION_SCALE = 256
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096


def top_k_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = QUANTISATION_SCALE,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to ``floor(scale * x)``, so scores are exact integers. Ties go to the smaller id, and
    a query never matches its own id. Null vectors and vectors with null or non-finite components
    are dropped. Shorter vectors are zero-padded, and vectors too large for bigint scores raise an
    error. Null and duplicate ids are handled by ``deduplicate_by_key``. The result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    n_shards = max(
        math.ceil(vectors.count() / shard_rows), spark.sparkContext.defaultParallelism
    )
    trees = checkpoint(
        _quantise_vectors(vectors, scale)
        .withColumn("shard", _vector_partition_id(n_shards))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard_tree(shard, leaf_rows),
            "shard bigint, tree binary",
        )
    )
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    query_vectors = checkpoint(
        _quantise_vectors(queries, scale).withColumn(
            "block", _vector_partition_id(n_blocks)
        )
    )
    search = partial(_search_shards, trees, n_shards=n_shards, n_blocks=n_blocks, k=k)

    no_bound = struct(lit(NO_SCORE).alias("score"), lit(NO_ID).alias("vec_id"))
    initial_hits = checkpoint(
        search(query_vectors.withColumn("floor", no_bound), first_shard=True)
    )
    lower_bounds = initial_hits.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), struct("score", "vec_id").alias("floor")
    )
    bounded_queries = query_vectors.join(lower_bounds, "vec_id", "left")
    bounded_queries = bounded_queries.withColumn("floor", coalesce("floor", no_bound))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    candidates = initial_hits.unionByName(search(bounded_queries, first_shard=False))
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    valid_df = vectors.filter(forall(embedding, lambda x: F.abs(x) < math.inf))
    deduped_df = deduplicate_by_key(
        valid_df.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    quantised = transform(embedding, lambda x: floor(x * scale))
    return deduped_df.select(col("vec_id").cast("bigint"), quantised.alias("vector"))


def _vector_partition_id(n_parts: int) -> Column:
    """Hash-partition by id rather than by value, so heavily duplicated vectors do not cause skew."""
    return pmod(xxhash64("vec_id"), lit(n_parts))


def _search_shards(
    trees: DataFrame,
    queries: DataFrame,
    first_shard: bool,
    n_shards: int,
    n_blocks: int,
    k: int,
) -> DataFrame:
    """Search each query block's initial shard if ``first_shard`` is set, otherwise all other shards."""

    def explode_range(n: int, name: str) -> Column:
        return explode(sequence(lit(0), lit(n - 1).cast("bigint"))).alias(name)

    should_search = (col("block") % n_shards == col("shard")) == first_shard
    query_list = collect_list(struct("vec_id", "vector", "floor")).alias("queries")
    blocks = (
        queries.groupBy("block")
        .agg(query_list)
        .select("*", explode_range(n_shards, "shard"))
    )
    shards = trees.select("*", explode_range(n_blocks, "block"))
    return (
        blocks.filter(should_search)
        .join(shards.filter(should_search).hint("merge"), ["block", "shard"])
        .mapInArrow(
            partial(_query_trees, k=k),
            "query_id bigint, rank int, vec_id bigint, score bigint",
        )
    )


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    if np.abs(values.astype(float)).max(initial=0) ** 2 * matrix.shape[1] > 2**62:
        raise ValueError(
            "these vectors are too large for bigint scores; lower the scale"
        )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _build_shard_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    tree = KDTree(shard["vec_id"].to_numpy(), _matrix(shard["vector"]), leaf_rows)
    return pa.table({"shard": shard["shard"][:1], "tree": [pickle.dumps(tree)]})


def _query_trees(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pickled_tree, block in zip(batch["tree"], batch["queries"]):
            tree: KDTree = pickle.loads(pickled_tree.as_py())
            query_ids, vectors, lower_bounds = block.values.flatten()
            query_ids = query_ids.to_numpy()
            bound_scores, bound_ids = (
                column.to_numpy()[:, None] for column in lower_bounds.flatten()
            )
            scores = bound_scores.repeat(k, axis=1)
            ids = bound_ids.repeat(k, axis=1)
            tree.search(query_ids, _matrix(vectors, tree.width), scores, ids)
            wins_tie = (scores > NO_SCORE) & (ids < bound_ids)
            rows, positions = np.nonzero((scores > bound_scores) | wins_tie)
            rank = positions.astype(np.int32) + 1
            columns = (
                query_ids[rows],
                rank,
                ids[rows, positions],
                scores[rows, positions],
            )
            yield pa.record_batch(
                list(columns), ["query_id", "rank", "vec_id", "score"]
            )
