"""Queries that run the corpus operators with standard settings on the tables in a data directory.

Large outputs, such as cleaned texts and token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lendlens.llm.corpus import read, text_bytes
from lendlens.llm.decontamination import decontaminate
from lendlens.llm.kernels.tokenizer import tokenizer_path
from lendlens.llm.line_dedup import remove_repeated_units
from lendlens.llm.near_dedup import find_near_duplicates
from lendlens.llm.packing import pack_documents
from lendlens.llm.quality import QualityModel, fit_quality_model
from lendlens.llm.secret_scan import (
    KNOWN_FORMATS,
    OPAQUE_TOKEN_RULE,
    RULES,
    scan_secrets,
)
from lendlens.llm.sharding import shard_documents
from lendlens.llm.suffix_dedup import remove_repeated_passages
from lendlens.llm.vector_search import top_k_neighbours

N_SHARDS = 24
N_NEIGHBOURS = 5
QUERY_EVERY = 50

# Metadata features for the quality model. A document's source must not affect whether it is kept.
TEXT_METADATA = (
    "floor(log2(1 + octet_length(coalesce(text, ''))))",
    "length(coalesce(text, '')) = octet_length(coalesce(text, ''))",
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines removed, along with the removed spans."""
    return remove_repeated_units(read(spark, data_dir))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read(spark, data_dir), labels, metadata=TEXT_METADATA)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    scored = train_quality_model(spark, data_dir).score(read(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, with counts by kind and verdict.

    A span covers the full match, so for an assignment it starts at the variable name.
    """

    def count_secrets(field: str, value: str) -> Column:
        return size(F.filter("secrets", lambda s: s[field] == value)).cast("bigint")

    def to_sortable_span(secret: Column) -> Column:
        rule_position = array_position(lit([rule.kind for rule in RULES]), secret.kind)
        span = concat_ws(":", secret.kind, secret.match_start, secret.end)
        return struct(
            secret.match_start.alias("start"),
            rule_position.alias("rule"),
            span.alias("span"),
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")

    known_format_secrets = F.filter(
        "secrets", lambda s: s.kind != OPAQUE_TOKEN_RULE.kind
    )
    return scan_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(
            count_secrets("kind", rule.kind).alias(f"n_{rule.kind}")
            for rule in KNOWN_FORMATS
        ),
        sha2(format_spans(known_format_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict).alias(f"n_{verdict}")
            for verdict in ("live", "shared", "example")
        ),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of duplicate text removed per document and a digest of the remaining text."""
    return remove_repeated_passages(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of the matched item ids."""
    return decontaminate(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(read(spark, data_dir), tokenizer_path()).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_id",
        "bm25",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes."""
    docs = read(spark, data_dir).withColumn("text_crc32", crc32(text_bytes()))
    return shard_documents(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k nearest neighbours among all embeddings for every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_k_neighbours(vectors, queries, N_NEIGHBOURS)
