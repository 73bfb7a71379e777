"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations, groupby

Texts = Mapping[int, str | None]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_true_runs(flags: Iterable[bool]) -> list[tuple[int, int]]:
    runs, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        runs += [(start, end)] if flag else []
        start = end
    return runs


def roots(nodes: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicates(texts: Texts) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component ID."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a & set_b and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in roots(shingle_sets, edges).items()
    }


def remove_repeated_bytes(
    texts: Texts, window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's removed spans and remaining bytes after substring deduplication."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ]
        removal_mask = [False] * len(data)
        for i, window in enumerate(windows):
            if window in seen:
                removal_mask[i : i + window_size] = [True] * window_size
        seen.update(windows)
        result[doc_id] = find_true_runs(removal_mask), bytes(
            b for b, removed in zip(data, removal_mask) if not removed
        )
    return result


def find_benchmark_hits(
    texts: Texts, items: Iterable[tuple], ngram_size: int = 10, coverage: float = 1.0
) -> dict[int, tuple[int, list[tuple[int, int]], list[str]]]:
    """Return each document's word count, matched spans and matching benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            n = min(ngram_size, math.ceil(coverage * len(words)))
            for i in range(len(words) - n + 1):
                ngram_index[words[i : i + n]].add(item_id)
    lengths, result = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_mask = [False] * len(words)
        matched_ids = set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if words[i : i + n] in ngram_index:
                    hit_mask[i : i + n] = [True] * n
                    matched_ids |= ngram_index[words[i : i + n]]
        result[doc_id] = (
            len(words),
            find_true_runs(hit_mask),
            sorted(map(str, matched_ids - {None})),
        )
    return result


def find_known_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k_inner_products(
    vectors: Mapping[int, list | None], query_ids: Iterable[int], k: int
) -> list:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    result = []
    for query_id in sorted(set(query_ids) & set(quantized)):
        candidate_ids = quantized.keys() - {query_id}
        scored = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], quantized[i])), i)
            for i in candidate_ids
        )
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return result


def bm25(texts: Texts) -> Callable[[int, int], float]:
    """Return a BM25 scoring function that uses a seed document's distinct terms as the query."""
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    term_freqs = {
        i: Counter(re.findall(word_pattern, lower_ascii(text)))
        for i, text in texts.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)

    def score(seed_id: int, doc_id: int) -> float:
        tf = term_freqs[doc_id]
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in term_freqs[seed_id]
        )

    return score
