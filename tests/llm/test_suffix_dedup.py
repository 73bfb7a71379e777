import hashlib
import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlens.llm.kernels.arrays import lengths_to_offsets
from lendlens.llm.kernels.loser_tree import merge_runs
from lendlens.llm.queries import suffix_dedup
from lendlens.llm.suffix_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.made_up import replace_words, generate_text


def collect_by_doc_id(df):
    return {
        r.doc_id: (list(map(tuple, r.removed_spans)), bytes(r.kept))
        for r in df.collect()
    }


def common_prefix_lengths(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


short_strings = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


@given(
    st.lists(st.lists(short_strings, min_size=1, max_size=8).map(sorted), max_size=9)
)
def test_loser_tree_returns_sorted_order_and_common_prefix_lengths(runs):
    strings = [string for run in runs for string in run]
    lcp_lengths = [n for run in runs for n in common_prefix_lengths(run)]
    suffixes = [string[n:] for string, n in zip(strings, lcp_lengths)]
    order, merged_lcp_lengths = merge_runs(
        lengths_to_offsets(list(map(len, runs))), lcp_lengths, suffixes
    )
    assert [strings[i] for i in order] == sorted(strings)
    assert merged_lcp_lengths.tolist() == common_prefix_lengths(sorted(strings))


def test_query_matches_brute_force(spark, tiny_dir, tiny_texts):
    expected = {}
    for doc_id, (spans, deduplicated) in brute_force.remove_repeated_bytes(
        tiny_texts, 50
    ).items():
        size = len(tiny_texts[doc_id].encode())
        expected[doc_id] = (
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in suffix_dedup(spark, tiny_dir).collect()
    } == expected


@pytest.mark.parametrize(("width", "hot_blocks"), [(2, 99), (9, 99), (12, 2), (50, 0)])
def test_matches_brute_force_on_small_alphabet(documents, width, hot_blocks):
    rng = random.Random(width)
    fragments = ["a", "b", "\0", "é", "a" * 30, "ab" * 20]
    texts = {
        i: "".join(rng.choices(fragments, [9, 9, 4, 2, 1, 1], k=i % 70))
        for i in range(-9, 140)
    }
    result = remove_repeated_passages(documents(texts), width, 2000, hot_blocks)
    assert collect_by_doc_id(result) == brute_force.remove_repeated_bytes(texts, width)


def test_handles_edge_case_rows(documents):
    passage = "".join(map(chr, range(40, 90)))
    long_text = generate_text(40_000, "long")
    texts = {
        1: passage,
        2: f"~{passage}~",
        3: passage[:49],
        4: passage[:25],
        5: passage[25:],
        6: generate_text(20, "own") * 3,
        7: None,
        8: "",
        9: long_text,
        2**62: replace_words(long_text, 900, "copy"),
    }
    docs = documents([*texts.items(), (1, passage), (None, long_text)])
    result = collect_by_doc_id(remove_repeated_passages(docs))
    assert result == brute_force.remove_repeated_bytes(texts, 50)
    assert result[2] == ([(1, 51)], b"~~")
    assert not any(result[doc_id][0] for doc_id in (1, 3, 4, 5, 6, 9))


def test_handles_empty_input(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_texts_are_shuffled_once(spark, tiny_dir):
    result = suffix_dedup(spark, tiny_dir)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
