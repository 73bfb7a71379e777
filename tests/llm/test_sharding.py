import re
import zlib

import pandas as pd
from pyspark.sql.functions import col, spark_partition_id

from lendlens.llm.queries import shard_placement
from lendlens.llm.sharding import histogram_sort, shard_documents
from tests.comparison import collect_sorted_rows


def assert_contiguous_slots(sharded_df):
    for _, shard in sharded_df.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_query_shards_all_documents_with_one_shuffle(spark, small_dir):
    result = shard_placement(spark, small_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    sharded_df = result.toPandas().merge(
        pd.read_parquet(f"{small_dir}/documents.parquet"), "outer"
    )
    text_bytes = sharded_df.text.str.encode("utf-8")
    assert (sharded_df["size"] == text_bytes.map(len) + 8).all()
    assert (sharded_df.text_crc32 == text_bytes.map(zlib.crc32)).all()
    assert set(sharded_df.law) == {"bytes"} and sharded_df.grown_shard.isna().all()
    assert_contiguous_slots(sharded_df)
    shard_sizes = sharded_df.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(24))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= sharded_df["size"].max()


def test_skewed_keys_are_balanced_within_tolerance_and_sorted_across_partitions(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN xxhash64(id) ELSE 9223372036854775807 - id END"
    df = spark.range(30_000).selectExpr(f"{key_expr} AS key", "1 + id % 7 AS weight")
    sharded_df = histogram_sort(
        df, col("key"), col("weight"), 5, 0.002, part_bytes=5000
    )
    sharded_df = sharded_df.withColumn("task", spark_partition_id()).toPandas()
    assert sharded_df.sort_values(["shard", "slot"]).key.is_monotonic_increasing
    assert_contiguous_slots(sharded_df)
    shard_sizes = sharded_df.groupby("shard")["size"].sum()
    assert (shard_sizes / shard_sizes.mean() - 1).abs().max() <= 0.002
    assert sharded_df.groupby("task")["size"].sum().max() < 5500


def test_hot_key_is_split_across_shards_regardless_of_input_partitioning(documents):
    docs = documents({i: "hot!" if i % 3 == 0 else f"{i:04}" for i in range(3000)})
    sharded_df = shard_documents(docs, 10).select("doc_id", "shard", "slot")
    assert set(sharded_df.toPandas().shard.value_counts()) == {300}
    resharded_df = shard_documents(docs.repartition(7), 10)
    assert collect_sorted_rows(
        resharded_df.select(sharded_df.columns)
    ) == collect_sorted_rows(sharded_df)


def test_slots_of_duplicates_with_colliding_keys_are_independent_of_row_order(spark):
    def get_assignments(doc_id_expr: str) -> dict[int, tuple]:
        docs = spark.range(20_000).selectExpr(
            f"{doc_id_expr} AS doc_id", "'copy' AS text"
        )
        return {
            row.doc_id: (row.shard, row.slot)
            for row in shard_documents(docs, 1).collect()
        }

    assert get_assignments("id") == get_assignments("19999 - id")


def test_handles_edge_case_rows(documents):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "no id"),
        (4, "x" * 2_000_000),
    ]
    docs = documents(rows)
    sharded_df = shard_documents(docs, 24).toPandas()
    assert list(sharded_df.columns) == docs.columns
    assert sorted(sharded_df["size"]) == [8, 8, 10, 10, 13, 2_000_008]
    assert (
        sharded_df.shard.between(0, 23).all()
        and sharded_df[sharded_df.doc_id == 3].shard.nunique() == 1
    )
    assert_contiguous_slots(sharded_df)
    assert_contiguous_slots(shard_documents(docs, 1).toPandas())


def test_handles_empty_input(documents):
    assert shard_documents(documents([]), 24).collect() == []
