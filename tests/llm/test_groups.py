import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lendlens.llm import groups
from lendlens.llm.groups import salted_join
from tests.comparison import collect_sorted_rows

N_ROWS = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which a third of the rows share one key, and its row counts per key.

    Automatic broadcast joins and AQE partition coalescing are disabled so they cannot mask the skew.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(N_ROWS).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 5) AS key")
    return df, df.groupBy("key").agg(count("*").alias("n"))


def test_salted_join_matches_plain_join_and_balances_partitions(skewed):
    df, sizes_df = skewed
    joined_df = salted_join(df, sizes_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(sizes_df, "key")
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < N_ROWS / 6


def test_inaccurate_group_sizes_do_not_affect_result(skewed, table):
    df, _ = skewed
    lookup_df = table(
        [(3, "small"), (4, "unlisted"), (None, "null")], "key long, name string"
    )
    inaccurate_sizes_df = table(
        [(-1, 20_000), (3, 5000), (None, 900)], "key long, n long"
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key"))
    for sizes_df in (inaccurate_sizes_df, inaccurate_sizes_df.limit(0)):
        assert (
            collect_sorted_rows(salted_join(df, lookup_df, ["key"], sizes_df))
            == expected
        )


def test_broadcast_size_is_bounded_with_many_hot_keys(spark, monkeypatch):
    broadcast_sizes = []
    monkeypatch.setattr(groups, "MAX_HOT_GROUPS", 50)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda keys_df: broadcast_sizes.append(keys_df.count()) or keys_df,
    )
    sizes_df = spark.range(1, 1000).selectExpr("id", "1000000000 DIV id AS n")
    salted_join(spark.range(10), sizes_df, ["id"])
    assert broadcast_sizes and all(0 < n < 50 for n in broadcast_sizes)
