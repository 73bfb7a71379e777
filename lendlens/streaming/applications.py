"""Enrich and score applications as they arrive.

Credit history is aggregated once at stream startup. Each micro-batch then scans that table for its
own applicants, because a stream-static outer join would shuffle the entire table every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators.cleaning import clean_applications
from lendlens.operators.history import join_rollups, combined_rollup
from lendlens.operators.metrics import PROB
from lendlens.operators.scoping import KeyScope
from lendlens.plans import scoring, training
from lendlens.plans.training import Predictor, Preparation
from lendlens.sources.model_store import ModelStore
from lendlens.sources.schemas import APPLICANT_ID, APPLICATION_TEST
from lendlens.sources.scratch import new_scratch_path
from lendlens.sources.stores import BatchLog, StoredTable
from lendlens.sources.tables import read_history, read_table, stream_batches
from lendlens.streaming.runner import StreamJob


class _ApplicationStream:
    """A stream of applications and the precomputed history features used to enrich them."""

    def __init__(
        self, spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None
    ):
        self.stream, self._rows = stream_batches(
            spark, data_dir, APPLICATION_TEST, files_per_batch
        )
        self._rollup = StoredTable(spark, f"{root}/history_features")
        self._rollup.write(combined_rollup(read_history(spark, data_dir)))

    def enrich(self, batch_df: DataFrame) -> DataFrame:
        cleaned = clean_applications(self._rows(batch_df))
        return join_rollups(
            cleaned, KeyScope(cleaned, APPLICANT_ID).prefilter(self._rollup.read())
        )


def application_features_job(
    spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build a job that cleans applications, joins history features and appends them to a table."""
    applications = _ApplicationStream(spark, data_dir, root, files_per_batch)
    table = BatchLog(spark, f"{root}/features", "batch")

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.write(batch_name, applications.enrich(batch_df))

    return StreamJob(root, applications.stream, write_batch, table.read_all)


def build_scoring_job(
    model_store: ModelStore,
    data_dir: str,
    root: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build a job that appends a prediction per application, using the release live at startup."""
    release = model_store.published()
    version = model_store.version(release.version)
    preparation = Preparation.load(version)
    predictor = Predictor.load(version)
    applications = _ApplicationStream(
        model_store.spark, data_dir, root, files_per_batch
    )
    table = BatchLog(model_store.spark, f"{root}/predictions", "batch")

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        scored = predictor.score(
            preparation.replay(applications.enrich(batch_df)), APPLICANT_ID
        )
        scoring.write_predictions(
            table, batch_name, scored, release.threshold, version.name
        )

    return StreamJob(root, applications.stream, write_batch, table.read_all)


def compare_with_batch(model_store: ModelStore, data_dir: str, root: str) -> DataFrame:
    """Return the streaming predictions joined with the batch job's probability, ``batch_prob``."""
    stream_predictions = (
        build_scoring_job(model_store, data_dir, root).catch_up().drop("batch")
    )
    batch_predictions = scoring.read_run(
        model_store, scoring.score(model_store, data_dir)
    )
    return stream_predictions.join(
        batch_predictions.selectExpr(APPLICANT_ID, f"{PROB} AS batch_prob"),
        APPLICANT_ID,
        "left",
    )


def stream_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all new applications and return days employed and the 21 history features."""
    job = application_features_job(spark, data_dir, new_scratch_path(spark, "stream"))
    passthrough_df = read_table(spark, data_dir, APPLICATION_TEST).drop(
        APPLICANT_ID, "days_employed"
    )
    return job.catch_up().drop("batch", *passthrough_df.columns)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model, then score the new applications in streaming and batch mode."""
    model_store = training.scratch_store(spark)
    training.train(model_store, data_dir)
    return compare_with_batch(model_store, data_dir, new_scratch_path(spark, "stream"))
