import random

import numpy as np
import pytest

from lendlens.llm import near_dedup
from lendlens.llm.components import connected_components
from lendlens.llm.kernels.shingles import Similarity
from lendlens.llm.near_dedup import find_near_duplicates
from lendlens.llm.queries import near_duplicates
from tests.llm import brute_force
from tests.llm.made_up import replace_words, generate_text, words


def collect_by_doc_id(df):
    rows = df.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of rows assigned to comparison tiles in each search stage."""
    row_counts, original_links = [], near_dedup._links

    def spy_links(tiles, **kwargs):
        row_counts.append(tiles.count())
        return original_links(tiles, **kwargs)

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    return row_counts


def test_query_matches_brute_force(spark, tiny_dir, tiny_texts):
    assert collect_by_doc_id(
        near_duplicates(spark, tiny_dir)
    ) == brute_force.near_duplicates(tiny_texts)


@pytest.mark.parametrize("crowd_blocks", [near_dedup.CROWD_BLOCKS, 1000])
def test_finds_non_pivot_pairs_across_blocks(documents, monkeypatch, crowd_blocks):
    monkeypatch.setattr(near_dedup, "CROWD_BLOCKS", crowd_blocks)
    base_text = generate_text(120, "base")
    texts = {i: replace_words(base_text, 5, i) for i in range(30)}
    texts |= {100 + i: replace_words(texts[10 + i], 3, -i) for i in range(20)}
    expected = brute_force.near_duplicates(texts)
    assert 20 < len({root for _, root in expected.values()}) < 50
    # With one MinHash value per band, nearly every pivot matches no other document in its bucket.
    result = find_near_duplicates(
        documents(texts), Similarity(bands=12, band_size=1), block_docs=6
    )
    assert collect_by_doc_id(result) == expected


def test_edge_case_rows_and_threshold_boundary(documents):
    base_words = words(104, "run")
    other_words = words(104, "other")
    long_text = generate_text(60_000, "long")
    texts = {
        1: " ".join(base_words),
        2: " ".join(base_words[:79]),
        3: " ".join(other_words),
        4: " ".join(other_words[:78]),
        5: None,
        6: "",
        7: " \n\x0b",
        8: "Two\tWORDS",
        9: "two words",
        10: "words two",
        11: "É b",
        12: "é b",
        -13: long_text,
        14: replace_words(long_text, 500, "copy"),
        15: long_text[: len(long_text) // 2],
    }
    rows = [*texts.items(), (1, texts[1]), (9, "a lesser text"), (None, texts[1])]
    result = collect_by_doc_id(find_near_duplicates(documents(rows)))
    assert result == brute_force.near_duplicates(texts)
    assert {doc_id: root for doc_id, (_, root) in result.items() if root != doc_id} == {
        2: 1,
        9: 8,
        14: -13,
    }


def test_no_documents(documents):
    assert find_near_duplicates(documents([])).collect() == []


def test_templated_pages_scale_linearly_without_losing_matches(documents, compared):
    template = generate_text(100, "template")
    texts = {i: f"{template} {generate_text(25, i)}" for i in range(400)}
    texts |= {1000 + i: replace_words(texts[300 + i], 3, -i) for i in range(40)}
    expected = brute_force.near_duplicates(texts)
    assert len({root for _, root in expected.values()}) == 400
    assert (
        collect_by_doc_id(find_near_duplicates(documents(texts), block_docs=2))
        == expected
    )
    assert len(compared) == 3 and sum(compared[1:]) < 2 * len(texts)


def test_large_near_duplicate_cluster_scales_linearly(documents, compared):
    base_text = generate_text(300, "base")
    result = find_near_duplicates(
        documents({i: replace_words(base_text, 1, i) for i in range(1500)})
    )
    assert {root for _, root in collect_by_doc_id(result).values()} == {0}
    assert compared[0] < 6 * 1500 and compared[1] == 0


def test_minhash_jaccard_estimate_is_unbiased():
    similarity, estimates = Similarity(), []
    for seed in range(60):
        base_words = words(204, seed)
        shingle_sets = similarity.shingle_sets(
            [" ".join(base_words).encode(), " ".join(base_words[:154]).encode()]
        )
        estimates.append(np.mean(np.equal(*similarity.signatures(shingle_sets))))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) == pytest.approx(
        (0.75 * 0.25 / similarity.n_minima) ** 0.5, rel=0.3
    )


def test_connected_components_handles_chain_star_and_self_loops(table):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, i) for i in range(100, 300)),
        (7000, 7000),
    ] * 2
    expected = brute_force.roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table([*edges, (None, 1)], "x long, y long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
