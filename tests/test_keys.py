from lendlens.operators.keys import find_duplicate_keys


def test_duplicate_key_search_scales_partition_count_with_table_size(spark):
    def count_rows_per_partition(n_keys):
        df = spark.range(2 * n_keys).selectExpr("id DIV 2 AS loan", "id AS amount")
        duplicates_df = find_duplicate_keys(df, ["loan"], cells_per_task=2000)
        by_partition = duplicates_df.selectExpr(
            "spark_partition_id() AS task", "n_rows"
        ).groupBy("task")
        return [n for _, n in by_partition.sum("n_rows").collect()]

    for n_keys in (5000, 50_000):
        partition_sizes = count_rows_per_partition(n_keys)
        assert sum(partition_sizes) == 2 * n_keys and max(partition_sizes) < 1300


def test_distinct_rows_of_skewed_key_are_counted_across_partitions(table):
    rows = [(None, float(i % 50)) for i in range(200)]
    rows += [(1, 0.0), (1, -0.0), (2, None), (2, None), (2, 1.0), (3, 1.0)]
    duplicates_df = find_duplicate_keys(
        table(rows, "loan bigint, amount double"), ["loan"], cells_per_task=20
    )
    assert set(map(tuple, duplicates_df.collect())) == {
        (None, 200, 50),
        (1, 2, 1),
        (2, 3, 2),
    }
