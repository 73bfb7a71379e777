import re
from collections import Counter
from itertools import accumulate

import pytest

from lendlens.llm.corpus import read
from lendlens.llm.line_dedup import remove_repeated_units
from lendlens.llm.queries import line_dedup
from tests.llm import brute_force
from tests.llm.made_up import generate_text

NOTICE = "All rights are reserved here."


def collect_by_doc_id(df):
    return {
        row.doc_id: (row.text, list(map(tuple, row.removed_spans)))
        for row in df.collect()
    }


def test_line_dedup_matches_brute_force(spark, tiny_dir, tiny_texts):
    lines = {i: re.findall(r"[^\n]*\n?", text) for i, text in tiny_texts.items()}
    normalized_lines = {
        i: [" ".join(line.casefold().split()) for line in doc_lines]
        for i, doc_lines in lines.items()
    }
    doc_freqs = Counter(
        normalized
        for doc_lines in normalized_lines.values()
        for normalized in set(doc_lines)
    )
    seen_lines = set()
    seen_texts = set()
    expected = {}
    for doc_id, text in sorted(tiny_texts.items()):
        nonblank_lines = tuple(filter(None, normalized_lines[doc_id]))
        dup_flags = []
        for normalized in nonblank_lines:
            dup_flags.append(normalized in seen_lines)
            seen_lines.add(normalized)
        flag_windows, removal_mask = (
            zip([False, *dup_flags], dup_flags, [*dup_flags[1:], False]),
            [],
        )
        for line, normalized in zip(lines[doc_id], normalized_lines[doc_id]):
            prev_is_dup, is_dup, next_is_dup = (
                next(flag_windows) if normalized else [False] * 3
            )
            high_confidence = (
                len(normalized) >= 20
                or doc_freqs[normalized] >= 10
                or nonblank_lines in seen_texts
            )
            removal_mask += [
                is_dup and (high_confidence or prev_is_dup or next_is_dup)
            ] * len(line)
        seen_texts.add(nonblank_lines)
        deduped_text = "".join(
            char for char, removed in zip(text, removal_mask) if not removed
        )
        expected[doc_id] = deduped_text, brute_force.find_true_runs(removal_mask)
    assert (
        collect_by_doc_id(
            remove_repeated_units(read(spark, tiny_dir), min_passage_chars=None)
        )
        == expected
    )


def test_query_empties_duplicate_documents_and_spans_restore_original_text(
    spark, tiny_dir, tiny_texts
):
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(tiny_texts.items(), reverse=True)
    }
    rows = line_dedup(spark, tiny_dir).collect()
    assert len(rows) == len(tiny_texts) > len(first_id_by_text)
    for row in rows:
        original = tiny_texts[row.doc_id]
        restored = row.text
        for start, end in row.removed_spans:
            restored = restored[:start] + original[start:end] + restored[start:]
        assert restored == original
        assert row.n_removed_chars == len(original) - len(row.text)
        if first_id_by_text[original] != row.doc_id:
            assert not row.text.strip()


def test_removes_short_header_with_high_document_frequency(documents):
    bodies = {i: generate_text(8, i) for i in range(19)}
    texts = {i: ("Home\n" if i < 10 else "Yes.\n") + body for i, body in bodies.items()}
    texts[18] += "\nYes."
    result = collect_by_doc_id(remove_repeated_units(documents(texts).repartition(3)))
    expected = texts | {i: bodies[i] for i in range(1, 10)}
    assert {i: text for i, (text, _) in result.items()} == expected


def test_removes_rare_short_line_next_to_duplicate_line_or_in_duplicate_document(
    documents,
):
    cases = [
        (f"Top\n{NOTICE}\nEnd", f"Top\n{NOTICE}\nEnd"),
        (f"one\nTop\n\n{NOTICE}\nEnd", "one\n\n"),
        (f"Top\ntwo\n{NOTICE}", "Top\ntwo\n"),
        ("Top\nEnd", ""),
        ("End", "End"),
        ("End", ""),
    ]
    result = collect_by_doc_id(
        remove_repeated_units(documents({i: c[0] for i, c in enumerate(cases)}))
    )
    assert [result[i][0] for i in range(len(cases))] == [
        expected for _, expected in cases
    ]


def test_removes_duplicate_passage_within_line(documents):
    passage = "".join(f"{generate_text(15, i)}. " for i in range(5))
    parts = [f"{generate_text(20, 'before')}. ", passage, generate_text(20, "after")]
    docs = documents({1: f"Hello. {passage}Bye", 2: "".join(parts)})
    result = collect_by_doc_id(remove_repeated_units(docs))
    assert result[1][1] == []
    assert result[2] == (parts[0] + parts[2], [tuple(accumulate(map(len, parts[:2])))])


def test_paragraph_mode_compares_whole_paragraphs(documents):
    texts = {
        1: f"{NOTICE}\none\n\nrest",
        2: f"{NOTICE}\ntwo",
        3: f"x\n\n{NOTICE} ONE\n \n\ny",
    }
    result = collect_by_doc_id(remove_repeated_units(documents(texts), "paragraph"))
    assert [result[doc_id][0] for doc_id in texts] == [texts[1], texts[2], "x\n\ny"]
    with pytest.raises(ValueError, match="unit must be"):
        remove_repeated_units(documents(texts), "page")


def test_edge_case_rows(documents):
    long_text = "\n".join(generate_text(8, i) for i in range(20_000))
    rows = [
        (1, f"Yes.\n{NOTICE}\n\n{NOTICE}\nYes."),
        (2, "😀é\n  ALL  rights\tare reserved ｈere.\r\nend"),
        (3, None),
        (4, ""),
        *[(5, f"{long_text}\n{NOTICE}")] * 2,
        (None, NOTICE),
    ]
    assert collect_by_doc_id(remove_repeated_units(documents(rows))) == {
        1: (f"Yes.\n{NOTICE}\n\n", [(36, 70)]),
        2: ("😀é\nend", [(3, 37)]),
        3: ("", []),
        4: ("", []),
        5: (f"{long_text}\n", [(len(long_text) + 1, len(long_text) + 30)]),
    }


def test_no_documents(documents):
    assert remove_repeated_units(documents([])).collect() == []
