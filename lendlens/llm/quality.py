"""Score document quality with a factorisation machine trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lendlens.llm.corpus import text_bytes
from lendlens.llm.kernels import text_features
from lendlens.llm.kernels.arrays import lengths_to_offsets, text_chunks
from lendlens.llm.kernels.factorization import FactorizationMachine, SparseRows

MAX_LABELLED_ROWS = 10_000
ACCEPT_THRESHOLD = 0.5

# Statistics are clipped to this many standard deviations from the training set mean.
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. Its size depends only on its rank, not on the corpus."""

    machine: FactorizationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted``: 1 if ``score >= ACCEPT_THRESHOLD``, else 0.

        Each row is scored independently from its full text and metadata, without a shuffle, so
        duplicate rows get the same score and ids are ignored. Null text is treated as empty and
        null metadata as a regular category. Existing columns with those two names are overwritten.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice, features in _extract_feature_chunks(texts, metadata):
                _standardise(features, self.centre, self.spread)
                scores[row_slice] = self.machine.probabilities(features)
            return pa.array(scores)

        scored = docs.withColumn(
            "score", quality_score(text_bytes(), _hash_metadata(self.metadata))
        )
        return scored.withColumn(
            "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    rank: int = 4,
    steps: int = 400,
    l2: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the 0/1 column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    The features are hashed words, text structure statistics and the values of ``metadata``
    (categorical columns or SQL expressions). Each has a weight and ``rank`` latent factors that
    model pairwise interactions.

    Training uses at most ``max_labelled_rows`` documents, sampled by a seeded hash; only their
    features are collected to the driver. Null ids and null labels are ignored, multiple labels
    for an id are averaged, and duplicate documents are resolved by taking the maximum text. With
    no training examples, the model scores every document 0.5 and so rejects none.
    """
    sampled_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_labelled_rows)
    )
    inputs = struct(
        text_bytes().alias("text"), _hash_metadata(metadata).alias("metadata")
    )
    examples = (
        docs.select("doc_id", inputs.alias("inputs"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("inputs").alias("inputs"))
        .select(col("doc_id").cast("bigint"), "label", "inputs.*")
        .mapInArrow(
            _build_training_examples,
            "doc_id long, label double, slots array<short>, values array<float>",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    if not examples.num_rows:
        untrained = FactorizationMachine(np.zeros((1 + rank, text_features.N_FEATURES)))
        return QualityModel(untrained, np.zeros(1), np.ones(1), tuple(metadata))
    features = SparseRows(
        lengths_to_offsets(pc.list_value_length(examples["slots"]).to_numpy()),
        pc.list_flatten(examples["slots"]).to_numpy(),
        pc.list_flatten(examples["values"]).to_numpy().copy(),
    )
    statistics = features.values[text_features.statistic_indices(features)]
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.05)
    _standardise(features, mean, std)
    model = FactorizationMachine.fit(
        features,
        examples["label"].to_numpy(),
        text_features.N_FEATURES,
        rank,
        steps,
        l2,
        seed,
    )
    return QualityModel(model, mean, std, tuple(metadata))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata)
    slots = (pmod(hash_col, lit(text_features.METADATA_SLOTS)) for hash_col in hashes)
    return array(*slots).cast("array<int>")


def _extract_feature_chunks(
    texts: pa.Array, metadata: pa.Array
) -> Iterator[tuple[slice, SparseRows]]:
    for row_slice, chunk in text_chunks(texts):
        slots = np.array(metadata[row_slice].to_pylist(), np.int64)
        yield row_slice, text_features.extract_features(chunk, slots)


def _standardise(features: SparseRows, mean: np.ndarray, std: np.ndarray) -> None:
    indices = text_features.statistic_indices(features)
    z_scores = (features.values[indices] - mean) / std
    features.values[indices] = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, features in _extract_feature_chunks(
            batch["text"], batch["metadata"]
        ):
            yield (
                batch.select(["doc_id", "label"])[row_slice]
                .append_column(
                    "slots", pa.ListArray.from_arrays(features.bounds, features.slots)
                )
                .append_column(
                    "values", pa.ListArray.from_arrays(features.bounds, features.values)
                )
            )
