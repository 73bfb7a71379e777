import hashlib
import random
import re

from pyspark.sql.functions import element_at, lit

from lendlens.llm.queries import secret_findings
from lendlens.llm.secret_scan import scan_secrets
from tests.llm import brute_force
from tests.llm.made_up import generate_text

# All credentials in this file are fake and exist only for testing.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_OPAQUE_TOKEN = "madeUpToken-0123456789-XYZ"


def spans(row):
    return [(s.kind, s.start, s.end) for s in row.secrets]


def test_query_matches_brute_force(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    result = secret_findings(spark, small_dir)
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        known_spans = brute_force.find_known_secrets(
            texts[row.doc_id], whole_matches=True
        )
        span_strings = [":".join(map(str, span)) for span in known_spans]
        kinds = [span[0] for span in known_spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
    assert not re.search(
        "Python|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_assignment_span_starts_at_variable_name(spark, documents, tmp_path):
    texts = {
        1: f'😀 Token = "{FAKE_HEX_SECRET}"',
        2: f"{FAKE_HEX_SECRET}api_key:{FAKE_ACCESS_KEY}",
        3: "secret=short",
        4: None,
    }
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:43,hex:11:43", "hex:0:33,assign:32:60,access:40:60", "", ""]
    assert [row.spans for row in findings] == expected
    assert [row.base_sha256 for row in findings] == [
        hashlib.sha256(serialized_spans.encode()).hexdigest()
        for serialized_spans in expected
    ]


def test_detection_and_masking_match_brute_force_on_random_fragments(documents):
    fragments = [
        *"  ==:\"'\n😀é",
        "ToKen",
        "api_key",
        "paſſword",
        "passwd=",
        "abc123",
        "AKIA",
    ]
    fragments += [FAKE_ACCESS_KEY, FAKE_HEX_SECRET]
    rng = random.Random(4)
    texts = {i: "".join(rng.choices(fragments, k=i % 40)) for i in range(600)}
    for row in scan_secrets(documents(texts)).collect():
        known_spans = [span for span in spans(row) if span[0] != "opaque"]
        assert known_spans == brute_force.find_known_secrets(row.text)
        masked_offsets = {i for _, start, end in spans(row) for i in range(start, end)}
        unmasked_text = "".join(
            char for i, char in enumerate(row.text) if i not in masked_offsets
        )
        assert row.masked_text.replace("<SECRET>", "") == unmasked_text


def test_owner_count_distinguishes_example_from_live_credentials(documents):
    rows = [
        (i, f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}", f"owner {i % 3}")
        for i in range(6)
    ]
    rows += [
        (10 + i, f"token={FAKE_HEX_SECRET}; {FAKE_OPAQUE_TOKEN}x", "one owner")
        for i in range(9)
    ]
    rows += [(20 + i, "password: hunter2hunter2", f"owner {i}") for i in range(2)]
    findings = {row.doc_id: row for row in scan_secrets(documents(rows)).collect()}

    def summarize_secrets(doc_id):
        return [
            (s.kind, s.verdict, s.n_repositories, s.n_owners)
            for s in findings[doc_id].secrets
        ]

    assert summarize_secrets(0) == [("access", "example", 6, 3)]
    assert summarize_secrets(10) == [
        (kind, "live", 9, 1) for kind in ("assign", "hex", "opaque")
    ]
    assert summarize_secrets(20) == [("assign", "shared", 2, 2)]
    assert findings[0].masked_text == f"<EXAMPLE_KEY> {FAKE_OPAQUE_TOKEN}"
    assert findings[10].masked_text == "token=<SECRET>; <SECRET>"


def test_handles_edge_case_rows(documents):
    long_text = generate_text(200_000, "long")
    rows = [
        (1, FAKE_ACCESS_KEY, "a"),
        (1, FAKE_ACCESS_KEY, "a"),
        (1, f" {FAKE_HEX_SECRET}", None),
        (None, FAKE_ACCESS_KEY, None),
    ]
    rows += [(2, None, "a"), (3, "", "a")]
    rows += [
        (4, f"{long_text} {FAKE_HEX_SECRET * 9000}", "a"),
        (5, f"{FAKE_HEX_SECRET} " * 3000, "a"),
    ]
    docs = documents(rows)
    result = scan_secrets(docs)
    assert result.columns == [*docs.columns, "masked_text"]
    actual = [
        (row.doc_id, len(row.secrets), row.masked_text) for row in result.collect()
    ]
    expected = [(1, 1, "<SECRET>")] * 2 + [(1, 1, " <SECRET>"), (None, 1, "<SECRET>")]
    expected += [(2, 0, None), (3, 0, "")]
    expected += [(4, 1, f"{long_text} <SECRET>"), (5, 3000, "<SECRET> " * 3000)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_masks_every_checksum_in_large_manifest(documents):
    names = [f"résumé-{i}" for i in range(100_000)]
    manifest = "".join(f"{name} {i:032x}\n" for i, name in enumerate(names))
    result = scan_secrets(documents({1: manifest}))
    masked_text, last_secret = result.select(
        "masked_text", element_at("secrets", -1)
    ).first()
    assert masked_text.splitlines() == [f"{name} <SECRET>" for name in names]
    assert (last_secret.start, last_secret.end) == (
        len(manifest) - 33,
        len(manifest) - 1,
    )


def test_invalid_utf8_does_not_shift_mask_offsets(documents):
    # Synthetic input with intentionally invalid UTF-8 sequences.
    invalid_utf8 = b"\xff\xf0 \xe2\x82 " + FAKE_ACCESS_KEY.encode() + b" end"
    docs = documents({1: ""}).withColumn("text", lit(invalid_utf8).cast("string"))
    masked_text = scan_secrets(docs).select("masked_text").first()[0]
    assert masked_text == invalid_utf8.decode(errors="replace").replace(
        FAKE_ACCESS_KEY, "<SECRET>"
    )


def test_handles_empty_input(documents):
    assert scan_secrets(documents([])).collect() == []
