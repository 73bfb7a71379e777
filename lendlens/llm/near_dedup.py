"""Cluster near-duplicate documents with MinHash locality-sensitive hashing (LSH).

Documents whose signatures match on a band share a bucket. A bucket is never expanded into all
pairs. Its members are first compared with the pivot, the document with the smallest ``doc_id``,
which resolves a cluster of duplicates in linear time. Members that remain unconnected are then
compared block by block, so no edge within a bucket is missed.

Pages generated from the same template share buckets without being similar, and pivot comparisons
cannot resolve them. Members of these oversized buckets are re-bucketed by their rarest shingles,
which also preserves every edge, and then go through the same two steps.

In each step, a task processes one tile (a pair of bounded-size blocks) at a time. It filters
candidates by signature, and texts are fetched for exact comparison only for those that pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    stack,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from lendlens.llm.components import connected_components
from lendlens.llm.corpus import deduplicate_texts_by_id
from lendlens.llm.groups import salted_join, map_small_groups
from lendlens.llm.kernels.arrays import text_chunks
from lendlens.llm.kernels.shingles import MINHASH_TYPE, Similarity
from lendlens.llm.prefix_filter import rare_shingle_buckets
from lendlens.operators.scoping import KeyScope
from lendlens.sources.scratch import checkpoint

# Target documents per block. A long document counts once per _SHINGLES_PER_DOC shingles.
BLOCK_DOCS = 500
_SHINGLES_PER_DOC = 2000

# A bucket is oversized if it has more than this many blocks outside its largest component.
CROWD_BLOCKS = 2

_BUCKET_KEYS = ["pivot", "band"]
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "tile": pa.string(),
        "doc_id": pa.int64(),
        "label": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Texts are split on ASCII whitespace, with A-Z lowercased. Similar documents share an edge, and
    each connected component is identified by its smallest ``doc_id``, which is the document kept.
    Null or blank text has no shingles and matches nothing. Texts are never truncated and other
    columns are ignored. Null and duplicate ids are handled as in ``deduplicate_by_key``. Empty
    input returns no rows.
    """
    texts = deduplicate_texts_by_id(docs)
    compute_sketches = partial(_compute_sketches, similarity=similarity)
    sketches = checkpoint(
        texts.mapInArrow(compute_sketches, from_arrow_schema(_SKETCH_SCHEMA))
    )
    # Deduplicate identical shingle sets, so only the smallest doc_id of each enters the search.
    non_blank = sketches.where("n_shingles > 0")
    shingle_groups = checkpoint(
        non_blank.groupBy("digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        )
    )
    distinct = shingle_groups.drop("digest", "n")
    members = _assign_member_blocks(
        _build_band_buckets(distinct, similarity), block_docs
    )
    find_edges = partial(_links, distinct=distinct, texts=texts, similarity=similarity)
    pivot_components = connected_components(find_edges(_build_pivot_tiles(members)))
    unresolved = _find_unresolved_buckets(members, pivot_components)
    if unresolved.crowding():
        ids_to_rebucket = checkpoint(
            unresolved.within(unresolved.crowded()).select("doc_id").distinct()
        )
        rebucketed = _assign_member_blocks(
            _build_shingle_buckets(ids_to_rebucket, texts, similarity), block_docs
        )
        pivot_components = connected_components(
            pivot_components.union(find_edges(_build_pivot_tiles(rebucketed)))
        )
        retained_members = unresolved.within(
            members.join(ids_to_rebucket, "doc_id", "left_anti")
        )
        # Texts containing only common passages have no rare shingles, so band buckets can be cheaper.
        bucketings = retained_members.unionByName(rebucketed), members
        unresolved = min(
            (
                _find_unresolved_buckets(bucketing, pivot_components)
                for bucketing in bucketings
            ),
            key=_UnresolvedBuckets.crowding,
        )
    components = connected_components(
        pivot_components.union(find_edges(_build_block_tiles(unresolved)))
    )

    digest_labels = _resolve_root_labels(
        shingle_groups.select("digest", col("doc_id").alias("label")), components
    )
    labelled = salted_join(
        non_blank.drop("signature"), digest_labels, ["digest"], sizes=shingle_groups
    )
    blank = sketches.where("n_shingles = 0").withColumn("label", col("doc_id"))
    columns = ["doc_id", "n_shingles", col("label").alias("component_id")]
    result = labelled.select(columns).unionByName(blank.select(columns))
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in text_chunks(batch["text"]):
            shingle_sets = similarity.shingle_sets(texts)
            signatures = [
                signature.tobytes() for signature in similarity.signatures(shingle_sets)
            ]
            sizes = list(map(len, shingle_sets))
            digests = list(map(xxh3_128_digest, shingle_sets))
            yield pa.record_batch(
                [batch["doc_id"][row_slice], sizes, digests, signatures], _SKETCH_SCHEMA
            )


def _weight() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_DOC)


def _build_band_buckets(distinct: DataFrame, similarity: Similarity) -> DataFrame:
    """Return documents that share an LSH band, with their ``weight`` and the bucket's ``total``."""
    band_bytes = similarity.band_size * MINHASH_TYPE.itemsize
    band = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    doc_bands = distinct.select("*", band).select(
        "band",
        substring("signature", col("band") * band_bytes + 1, lit(band_bytes)).alias(
            "minima"
        ),
        "doc_id",
        _weight().alias("weight"),
    )
    buckets = checkpoint(
        doc_bands.groupBy("band", "minima")
        .agg(
            F.min("doc_id").alias("pivot"),
            F.sum("weight").alias("total"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    return salted_join(doc_bands, buckets, ["band", "minima"])


def _build_shingle_buckets(
    doc_ids: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Bucket like ``_build_band_buckets``, but by rare shingle, each encoded as a negative band."""
    buckets = rare_shingle_buckets(
        KeyScope(doc_ids, "doc_id").restrict(texts), similarity, _weight()
    )
    return buckets.withColumn("band", col("shingle").bitwiseOR(-(2**63)))


def _assign_member_blocks(buckets: DataFrame, block_docs: int) -> DataFrame:
    """Return non-pivot bucket members with their ``load`` and ``bucket_load``, measured in blocks."""
    return checkpoint(
        buckets.where("doc_id != pivot").select(
            *_BUCKET_KEYS,
            "doc_id",
            (col("weight") / block_docs).alias("load"),
            (col("total") / block_docs).alias("bucket_load"),
        )
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _assign_tile(df: DataFrame, left: Column, right: Column) -> DataFrame:
    """Assign the rows of a ``block`` to the tile that compares blocks ``left`` and ``right``."""
    return df.select(
        concat_ws(" ", *_BUCKET_KEYS, left, right).alias("tile"),
        "band",
        "doc_id",
        "label",
        (col("block") == left).alias("on_left"),
        (col("block") == right).alias("on_right"),
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles comparing each pivot (block -1) with its members, in their first shared band only."""
    pivot_pairs = (
        members.groupBy("pivot", "doc_id")
        .agg(
            F.min("band").alias("band"),
            min_by("bucket_load", "band").alias("bucket_load"),
        )
        .withColumn("right", _block_id(ceil("bucket_load")))
    )
    pivot_and_member = stack(lit(2), "pivot", lit(-1).cast("bigint"), "doc_id", "right")
    block_rows = pivot_pairs.select(
        *_BUCKET_KEYS, "right", pivot_and_member.alias("doc_id", "block")
    ).distinct()
    return _assign_tile(
        block_rows.withColumn("label", col("doc_id")), lit(-1), col("right")
    )


class _UnresolvedBuckets(NamedTuple):
    """Bucket members with their component ``label``, and the number of labels per bucket."""

    members: DataFrame
    buckets: DataFrame

    def within(self, df: DataFrame) -> DataFrame:
        """Return the members of the buckets referenced in ``df``, without their labels."""
        bucket_keys = checkpoint(df.select(_BUCKET_KEYS).distinct())
        return salted_join(
            self.members.drop("label"), bucket_keys, _BUCKET_KEYS, sizes=self.buckets
        )

    def crowded(self) -> DataFrame:
        return self.buckets.where(col("outer_blocks") > CROWD_BLOCKS)

    def crowding(self) -> int:
        """Estimate the number of tiles needed to process the oversized buckets."""
        n_tiles = expr("sum(outer_blocks * (outer_blocks + main_blocks))")
        return self.crowded().agg(n_tiles).first()[0] or 0


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame
) -> _UnresolvedBuckets:
    labelled = _resolve_root_labels(
        members.withColumn("label", col("doc_id")), components
    )
    buckets = checkpoint(
        labelled.groupBy(*_BUCKET_KEYS, "label")
        .agg(F.sum("load").alias("load"), count("*").alias("n"))
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_labels"),
            max_by("label", "load").alias("main_label"),
            ceil(F.max("load")).alias("main_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        .where("n > 1")
    )
    return _UnresolvedBuckets(labelled, buckets)


def _build_block_tiles(unresolved: _UnresolvedBuckets) -> DataFrame:
    """Build tiles comparing members outside a bucket's largest component with all bucket members."""
    main_blocks = col("main_blocks")
    outer_blocks = col("outer_blocks")
    in_main_component = col("label") == col("main_label")
    block = when(in_main_component, outer_blocks + _block_id(main_blocks)).otherwise(
        _block_id(outer_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_main_component, outer_blocks).otherwise(outer_blocks + main_blocks) - 1,
    )
    multi_component_buckets = unresolved.buckets.where("n_labels > 1")
    block_rows = salted_join(
        unresolved.members,
        multi_component_buckets,
        _BUCKET_KEYS,
        sizes=unresolved.buckets,
    ).select("*", block.alias("block"), explode(paired_blocks).alias("opposite"))
    return _assign_tile(
        block_rows, least("block", "opposite"), greatest("block", "opposite")
    )


def _links(
    tiles: DataFrame, distinct: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    with_signatures = tiles.join(distinct, "doc_id")
    candidates = checkpoint(
        map_small_groups(with_signatures, "tile", similarity.screen, _CANDIDATE_SCHEMA)
    )
    with_texts = candidates.join(
        KeyScope(candidates, "doc_id").prefilter(texts), "doc_id"
    )
    return map_small_groups(with_texts, "tile", similarity.confirm, _EDGE_SCHEMA)


def _resolve_root_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` with its root. Labels are per-document ids, so the join is not skewed."""
    with_roots = df.join(components.withColumnRenamed("node", "label"), "label", "left")
    return with_roots.withColumn("label", coalesce("root", "label")).drop("root")
