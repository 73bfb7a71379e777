"""Batch scoring job: apply the published model to new applications without refitting."""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendlens.functions.reshape import melt, union_all
from lendlens.operators.history import build_mart, filter_history_to_batch
from lendlens.operators.loan_updates import get_affected_applicants
from lendlens.operators.metrics import PROB, with_prediction
from lendlens.operators.scoping import KeyScope
from lendlens.plans.features import scoring_mart
from lendlens.plans.ingestion import BureauStore, merge_deliveries
from lendlens.plans.training import (
    Predictor,
    Preparation,
    prepare_dataset,
    scratch_store,
    train,
)
from lendlens.session import short_methods
from lendlens.sources.model_store import ModelStore, ModelVersion, new_version_name
from lendlens.sources.schemas import APPLICANT_ID, APPLICATION_TEST
from lendlens.sources.scratch import checkpoint, new_scratch_path
from lendlens.sources.stores import BatchLog, RunStore
from lendlens.sources.tables import read_history, read_table

logger = logging.getLogger(__name__)


def prepare_batch(
    store: ModelStore, data_dir: str, version: ModelVersion, run: str
) -> DataFrame:
    """Write the scoring batch's features for a model version and read them back."""
    preparation = Preparation.load(version)
    feature_table = store.batch_features.table(run)
    feature_table.write(
        preparation.replay(scoring_mart(store.spark, data_dir)), version=version.name
    )
    return feature_table.read()


def write_predictions(
    prediction_store: RunStore | BatchLog,
    run: str,
    scores: DataFrame,
    threshold: float,
    version: str | None = None,
) -> None:
    """Threshold the scores and write them as a run, recording the threshold and model version."""
    predictions = with_prediction(scores, threshold).select(APPLICANT_ID, "pred", PROB)
    with short_methods(scores.sparkSession):
        prediction_store.write(run, predictions, threshold=threshold, version=version)


def score(store: ModelStore, data_dir: str, run: str | None = None) -> str:
    """Score the new applications with the published model and return the stored run's name."""
    release = store.published()
    version = store.version(release.version)
    run = run or new_version_name()
    logger.info("run %s: scoring with version %s", run, version.name)
    scores = Predictor.load(version).score(
        prepare_batch(store, data_dir, version, run), APPLICANT_ID
    )
    write_predictions(store.predictions, run, scores, release.threshold, version.name)
    return run


class RefreshResult(NamedTuple):
    """Result of an incremental refresh: the previous run, new run and rescored applicant IDs."""

    earlier_run: str
    run: str
    touched: DataFrame


def rescore(
    store: ModelStore,
    bureau: BureauStore,
    data_dir: str,
    previous_run: str | None = None,
    run: str | None = None,
) -> RefreshResult:
    """Merge new bureau deliveries, rescore the affected applicants and write a new run.

    Unaffected applicants keep their features and scores from ``previous_run`` (default: latest).
    Each run records how many ingested batches it includes, so no updates are missed when a
    refresh is rerun or another job has already merged the deliveries.
    """
    release = store.published()
    previous_run = previous_run or store.predictions.latest()
    previous_features = store.batch_features.table(previous_run)
    manifest = previous_features.newest().manifest
    if manifest["version"] != release.version:
        raise ValueError(
            f"run {previous_run} is not of the published model; score the batch anew"
        )
    merge_deliveries(bureau, data_dir)
    history = read_history(store.spark, data_dir)
    all_loan_records = union_all([history.bureau, bureau.reports.read_all()])
    new_reports = bureau.reports.read_all(skip=manifest.get("n_intakes", 0))
    affected_scope = KeyScope(
        checkpoint(get_affected_applicants(all_loan_records, new_reports)), APPLICANT_ID
    )
    batch = checkpoint(
        affected_scope.restrict(read_table(store.spark, data_dir, APPLICATION_TEST))
    )
    affected_ids = batch.select(APPLICANT_ID)

    def upsert_affected(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return existing_df.join(affected_ids, APPLICANT_ID, "left_anti").unionByName(
            updates_df
        )

    version = store.version(release.version)
    run = run or new_version_name()
    mart = build_mart(
        batch,
        filter_history_to_batch(replace(history, bureau=bureau.loans.read()), batch),
    )
    features = checkpoint(Preparation.load(version).replay(mart))
    store.batch_features.write(
        run,
        upsert_affected(features, previous_features.read()),
        version=version.name,
        n_intakes=bureau.reports.n_batches(),
    )
    previous_scores = (
        store.predictions.table(previous_run).read().select(APPLICANT_ID, PROB)
    )
    scores = upsert_affected(
        Predictor.load(version).score(features, APPLICANT_ID), previous_scores
    )
    write_predictions(store.predictions, run, scores, release.threshold, version.name)
    return RefreshResult(previous_run, run, affected_ids)


def compare_runs(store: ModelStore, refresh: RefreshResult) -> DataFrame:
    """Compare predictions before and after a refresh, with current active loan counts and debt."""
    features = store.batch_features.table(refresh.run).read()
    exposure_types = {
        "cnt_active_loan": "bigint",
        "total_amt_credit_sum_debt": "double",
    }
    exposure_exprs = [
        f"CAST({name if name in features.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in exposure_types.items()
    ]
    before, after = (store.predictions.table(run).read() for run in refresh[:2])
    return (
        features.join(
            refresh.touched.withColumn("touched", lit(True)), APPLICANT_ID, "left"
        )
        .selectExpr(APPLICANT_ID, "touched IS NOT NULL AS touched", *exposure_exprs)
        .join(
            before.selectExpr(APPLICANT_ID, f"{PROB} AS old_prob", "pred AS old_pred"),
            APPLICANT_ID,
        )
        .join(after.select(APPLICANT_ID, PROB, "pred"), APPLICANT_ID)
    )


def read_run(store: ModelStore, run: str) -> DataFrame:
    """Read a run's predictions and add its decision threshold as a column."""
    table = store.predictions.table(run)
    return table.read().withColumn(
        "threshold", lit(float(table.newest().manifest["threshold"]))
    )


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring batch in long format, limited to the columns selected in training."""
    store = scratch_store(spark)
    version = store.version(new_version_name())
    prepare_dataset(spark, data_dir, version)
    long_df = melt(
        prepare_batch(store, data_dir, version, new_version_name()), APPLICANT_ID
    )
    return long_df.drop("data_type").withColumnRenamed("column_name", "feature")


def scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model, then run the scoring job and return its stored predictions."""
    store = scratch_store(spark)
    train(store, data_dir)
    return read_run(store, score(store, data_dir))


def rescoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score, then apply the bureau deliveries and show which predictions they change."""
    store = scratch_store(spark)
    train(store, data_dir)
    score(store, data_dir)
    bureau = BureauStore(spark, new_scratch_path(spark, "bureau"))
    return compare_runs(store, rescore(store, bureau, data_dir))
