import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lendlens.llm.corpus import read
from lendlens.llm.kernels.kd_tree import NO_ID, NO_SCORE, KDTree
from lendlens.llm.queries import nearest_vectors
from lendlens.llm.vector_search import top_k_neighbours
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force

DDL = "vec_id long, embedding array<double>"


def test_query_matches_brute_force(spark, small_dir):
    vectors = dict(
        read(spark, small_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    expected = brute_force.top_k_inner_products(
        vectors, [i for i in vectors if i % 50 == 0], 5
    )
    assert collect_sorted_rows(nearest_vectors(spark, small_dir)) == expected


def test_breaks_ties_consistently_across_shards_and_blocks(table):
    vectors = dict(
        enumerate(np.random.default_rng(3).integers(-2, 3, (600, 3)).tolist(), -300)
    )
    df = table(vectors.items(), DDL)
    result = top_k_neighbours(
        df, df.filter("vec_id % 7 = 0"), 6, 256, 50, 30, leaf_rows=4
    )
    assert collect_sorted_rows(result) == brute_force.top_k_inner_products(
        vectors, range(-294, 300, 7), 6
    )


def test_handles_edge_case_rows(table):
    vectors = {
        1: [0.5, -0.001],
        2: [-1e6 - 1 / 256, 1e6],
        3: [1e6 + 3 / 256, 1e6 + 1 / 256],
        4: [0.5],
        5: [],
        6: None,
        7: [None, 1.0],
        8: [math.nan, 1.0],
        9: [1.0, -math.inf],
    }
    df = table([*vectors.items(), (1, vectors[1]), (None, [9.0, 9.0])], DDL)
    df = df.withColumns(
        dict.fromkeys(["score", "rank", "shard", "vector"], lit("extra"))
    )
    expected = brute_force.top_k_inner_products(vectors, vectors, 5)
    assert collect_sorted_rows(top_k_neighbours(df, df, 5)) == expected


def test_handles_empty_and_single_row_inputs(table):
    empty_df = table([], DDL)
    single_row_df = table([(1, [1.0])], DDL)
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_neighbours(vectors, queries, 5).collect() == []


def test_raises_when_scores_overflow_bigint(table):
    df = table([(1, [1e30]), (2, [1e30])], DDL)
    with pytest.raises(Exception, match="too large for bigint scores"):
        top_k_neighbours(df, df, 1).collect()


def test_bounding_boxes_and_score_threshold_prune_most_inner_products():
    vectors = np.random.default_rng(5).integers(-999, 999, (20_000, 3))
    tree = KDTree(np.arange(len(vectors)), vectors, leaf_rows=16)

    def count_inner_products(min_score):
        top_k = np.full((1, 5), min_score), np.full((1, 5), NO_ID)
        return tree.search(np.array([-1]), np.array([[3, -2, 1]]), *top_k)

    assert count_inner_products(5900) < count_inner_products(NO_SCORE) < 200
