"""Hash-based deduplication of lines or paragraphs across a corpus."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, count_if, row_number, when
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from lendlens.llm.corpus import deduplicate_texts_by_id
from lendlens.llm.kernels.arrays import (
    merge_spans,
    record_batch,
    text_chunks,
    remove_spans,
)

# A unit includes its trailing delimiter, so removing it leaves no gap.
UNIT_BREAKS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n(?:[ \t\r]*\n)+")}
SENTENCE_BREAK = re.compile(r"[.!?]\s+")

# Anything shorter, such as "Yes." or a stock phrase, may repeat by chance.
MIN_UNIT_CHARS = 20
MIN_PASSAGE_CHARS = 60
# A unit that appears in at least this many documents is boilerplate, regardless of length.
MIN_DOC_FREQUENCY = 10

_OCCURRENCE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "doc_id": pa.int64(),
        "span": pa.int64(),
        "short": pa.bool_(),
        "whole_text": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_removed_chars": pa.int64(),
        "longest_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = MIN_UNIT_CHARS,
    min_passage_chars: int | None = MIN_PASSAGE_CHARS,
    min_doc_frequency: int = MIN_DOC_FREQUENCY,
) -> DataFrame:
    """Keep only the first occurrence of each line or paragraph, ordered by ``doc_id`` and offset.

    Units are compared after NFKC normalisation, case folding and whitespace collapsing. Blank
    units are skipped. A duplicate with fewer than ``min_chars`` normalised characters is kept as
    coincidental only if it appears in fewer than ``min_doc_frequency`` documents, is not adjacent
    to another duplicate (ignoring whitespace), and is not the entire text of both its document
    and an earlier one.

    To catch passages pasted into the middle of a line, the shortest runs of complete sentences
    with at least ``min_passage_chars`` characters also count as units. Pass None to disable this.

    Returns one row per document with the remaining ``text``, the merged ``removed_spans`` as code
    point offsets into the original text, their total length ``n_removed_chars`` and their maximum
    length ``longest_removed``. Null text is treated as empty, texts are never truncated, and other
    columns are ignored. Null and duplicate ids are handled as in ``deduplicate_by_key``. Empty
    input returns no rows.

    Only the first occurrence of each digest and the few occurrences of rare short units are joined
    back to their documents. The digest is never a join key, so a line that appears in most
    documents costs only ``min_doc_frequency`` rows per task.
    """
    if unit not in UNIT_BREAKS:
        raise ValueError(f"unit must be one of {sorted(UNIT_BREAKS)}")
    texts = deduplicate_texts_by_id(docs)
    deduplicator = _UnitDeduplicator(UNIT_BREAKS[unit], min_chars, min_passage_chars)
    digest_window = Window.partitionBy("digest").orderBy("doc_id")
    unbounded_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_infrequent = count("*").over(unbounded_window) < min_doc_frequency
    is_duplicate_doc = col("whole_text") & (
        count_if("whole_text").over(digest_window) > 1
    )
    spans_by_doc = (
        texts.mapInArrow(
            deduplicator.occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA)
        )
        .withColumn("rank", row_number().over(digest_window))
        .where(col("rank") <= max(min_doc_frequency, 1))
        .withColumn("rare", col("short") & is_infrequent & ~is_duplicate_doc)
        .where("rank = 1 OR rare")
        .groupBy("doc_id")
        .agg(
            collect_list(when(col("rank") == 1, col("span"))).alias("winners"),
            collect_list(when(col("rare"), col("span"))).alias("rare"),
        )
    )
    texts_with_spans = texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return texts_with_spans.mapInArrow(
        deduplicator.rewrite, from_arrow_schema(_RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _UnitDeduplicator:
    """Deduplicates units in two passes. Between passes, spans are packed as ``start << 32 | end``."""

    breaks: re.Pattern
    min_chars: int
    min_passage_chars: int | None

    def _units(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield the span and normalised text of each non-blank unit, ordered by start offset."""
        for start, end in pairwise(
            [0, *(m.end() for m in self.breaks.finditer(text)), len(text)]
        ):
            if normalized := _normalize_unit(text[start:end]):
                yield start, end, normalized
            if self.min_passage_chars:
                boundaries = [
                    start,
                    *(m.end() for m in SENTENCE_BREAK.finditer(text, start, end)),
                    end,
                ]
                for passage_start in boundaries:
                    if passage_start + self.min_passage_chars <= end:
                        passage_end = boundaries[
                            bisect_left(
                                boundaries, passage_start + self.min_passage_chars
                            )
                        ]
                        if len(
                            normalized := _normalize_unit(
                                text[passage_start:passage_end]
                            )
                        ) >= max(self.min_chars, 1):
                            yield passage_start, passage_end, normalized

    def occurrences(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for docs in _decode_batches(batches):
            rows = [
                row for doc, text in docs for row in self._firsts(doc["doc_id"], text)
            ]
            yield record_batch(rows, _OCCURRENCE_SCHEMA)

    def _firsts(self, doc_id: int, text: str) -> Iterator[tuple]:
        """Yield one row per distinct unit in a document, so row counts equal document frequency."""
        seen, stripped_text = set(), text.strip()
        for start, end, normalized in self._units(text):
            if (digest := xxh3_128_digest(normalized.encode())) not in seen:
                seen.add(digest)
                is_short = len(normalized) < self.min_chars
                is_whole_text = is_short and text[start:end].strip() == stripped_text
                yield digest, doc_id, start << 32 | end, is_short, is_whole_text

    def rewrite(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _decode_batches(batches):
            results = [
                (
                    doc["doc_id"],
                    *self._cut(text, set(doc["winners"] or ()), set(doc["rare"] or ())),
                )
                for doc, text in docs
            ]
            yield record_batch(results, _RESULT_SCHEMA)

    def _cut(
        self, text: str, first_occurrences: set[int], rare_spans: set[int]
    ) -> tuple:
        duplicates, rare_units = [], set()
        for start, end, normalized in self._units(text):
            if start << 32 | end in rare_spans:
                rare_units.add(normalized)
            if start << 32 | end not in first_occurrences:
                duplicates.append((start, end, normalized in rare_units))
        spans_to_remove = list(_filter_isolated_repeats(text, duplicates))
        if not spans_to_remove:
            return text, 0, 0, []
        starts, ends = merge_spans(*np.array(spans_to_remove).T)
        merged_spans = list(zip(starts.tolist(), ends.tolist()))
        return (
            remove_spans(text, merged_spans),
            (ends - starts).sum(),
            (ends - starts).max(),
            merged_spans,
        )


def _normalize_unit(unit: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _filter_isolated_repeats(
    text: str, duplicates: list[tuple[int, int, bool]]
) -> Iterator[tuple[int, int]]:
    """Yield spans of sorted ``(start, end, is_rare)`` duplicates, skipping isolated rare ones."""
    max_end = 0
    for i, (start, end, is_rare) in enumerate(duplicates):
        if (
            not is_rare
            or (i > 0 and not text[max_end:start].strip())
            or (
                i + 1 < len(duplicates) and not text[end : duplicates[i + 1][0]].strip()
            )
        ):
            yield start, end
        max_end = max(max_end, end)


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[tuple[dict, str]]]:
    """Yield chunks of documents as ``(other columns, decoded text)`` pairs."""
    for batch in batches:
        for row_slice, texts in text_chunks(batch["text"]):
            other_columns = batch.drop_columns("text")[row_slice].to_pylist()
            yield zip(other_columns, (text.decode(errors="replace") for text in texts))
