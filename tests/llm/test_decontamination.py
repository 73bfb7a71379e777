import hashlib
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlens.llm.corpus import read
from lendlens.llm.decontamination import _find_overlaps, decontaminate
from lendlens.llm.kernels.suffix_automaton import SuffixAutomaton
from lendlens.llm.queries import benchmark_overlap
from tests.llm import brute_force
from tests.llm.made_up import generate_text, words

ITEMS_DDL = "item_id long, text string"

short_texts = st.lists(
    st.sampled_from(["a", "A", "b", "é", "É", "a,b"]), max_size=14
).map(" ".join)


@settings(max_examples=400, deadline=None)
@given(
    items=st.lists(short_texts),
    texts=st.lists(short_texts, min_size=1),
    width=st.integers(1, 6),
    coverage=st.sampled_from([1, 0.5]),
)
def test_automaton_matches_brute_force(items, texts, width, coverage):
    automaton = SuffixAutomaton(
        [(str(i), item.encode()) for i, item in enumerate(items)],
        lambda n: min(width, math.ceil(coverage * n)),
    )
    nulls = [None] * len(texts)
    overlaps = _find_overlaps(
        automaton, [text.encode() for text in texts], nulls, nulls
    )
    expected = brute_force.find_benchmark_hits(
        dict(enumerate(texts)), enumerate(items), width, coverage
    )
    assert [(n_words, spans, ids) for n_words, _, ids, spans, _ in overlaps] == list(
        expected.values()
    )


def test_query_matches_brute_force_without_shuffle(spark, small_dir):
    texts = dict(read(spark, small_dir).select("doc_id", "text").collect())
    hits = brute_force.find_benchmark_hits(
        texts, read(spark, small_dir, "benchmark").collect()
    )
    expected = {
        doc_id: (
            n_words,
            sum(end - start for start, end in spans),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(spans),
        )
        for doc_id, (n_words, spans, ids) in hits.items()
    }
    result = benchmark_overlap(spark, small_dir)
    assert {row[0]: row[1:] for row in result.collect()} == expected
    assert any(row[-1] for row in expected.values())
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 16])
def test_edge_case_rows_with_single_or_multiple_automata(
    documents, table, automaton_bytes
):
    item_words = words(14, "item")
    long_text = generate_text(200_000, "long")
    items = [(10, " ".join(item_words)), (9, "two words"), (9, "two words")]
    items += [(8, None), (7, "?!"), (None, "nameless")]
    texts = {
        1: f"Start: {', '.join(item_words[2:12])}! End",
        2: " ".join(item_words[:9]),
        3: f"{long_text} TWO-words {' '.join(item_words)}",
        4: None,
        5: "",
        None: "a nameless one",
    }
    docs = documents([*texts.items(), (1, texts[1])])
    rows = decontaminate(
        docs, table(items, ITEMS_DDL), automaton_bytes=automaton_bytes
    ).collect()
    assert len(rows) == 7
    assert {
        row.doc_id: (row.n_words, list(map(tuple, row.hit_spans)), row.item_ids)
        for row in rows
    } == brute_force.find_benchmark_hits(texts, items)
    cleaned = {1: "Start: ! End", 3: f"{long_text} ", None: "a  one"}
    assert {row.doc_id: row.clean_text for row in rows} == texts | cleaned


def test_empty_tables(documents, table):
    assert decontaminate(documents([]), table([(1, "item")], ITEMS_DDL)).collect() == []
    assert (
        not decontaminate(documents({1: "text"}), table([], ITEMS_DDL))
        .first()
        .contaminated
    )
