import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from lendlens.llm.corpus import deduplicate_texts_by_id
from lendlens.llm.kernels.shingles import Similarity
from lendlens.llm.prefix_filter import rare_shingle_buckets
from tests.llm.made_up import generate_text, words


def collect_buckets(docs, similarity: Similarity) -> list[set[int]]:
    buckets = defaultdict(set)
    for row in rare_shingle_buckets(
        deduplicate_texts_by_id(docs), similarity, lit(1)
    ).collect():
        buckets[row.shingle] |= {row.pivot, row.doc_id}
    return list(buckets.values())


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_every_similar_pair_shares_a_bucket(documents, percent):
    rng = random.Random(percent)
    vocabulary = words(12, "vocabulary")
    word_sets = {i: set(rng.sample(vocabulary, rng.randint(0, 10))) for i in range(200)}
    docs = documents(
        {i: " ".join(word_set) or None for i, word_set in word_sets.items()}
    )
    buckets = collect_buckets(docs, Similarity(shingle_words=1, percent=percent))
    similar_pairs = {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(word_sets.items(), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    }
    assert similar_pairs and similar_pairs <= {
        pair for bucket in buckets for pair in combinations(sorted(bucket), 2)
    }


def test_shared_template_only_buckets_pages_with_little_unique_content(documents):
    template = generate_text(100, "template")
    texts = {i: f"{template} {generate_text(32, i)}" for i in range(100)}
    texts |= {
        100: f"{texts[7]} more",
        101: f"{template} two words",
        102: f"{template} a b c",
    }
    buckets = collect_buckets(documents(texts), Similarity())
    assert {tuple(sorted(bucket)) for bucket in buckets} == {(7, 100), (101, 102)}
