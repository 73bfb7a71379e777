"""File-based model registry shared by training and scoring."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession

from lendlens.sources.stores import (
    EmptyStoreError,
    RevisionStore,
    RunStore,
    StoredTable,
    validate_name,
)

# Versions are named after their UTC start time, so the names sort chronologically.
VERSION_FORMAT = "%Y_%m_%d_%H_%M_%S_%f"


def new_version_name() -> str:
    return datetime.now(timezone.utc).strftime(VERSION_FORMAT)


class ModelVersion:
    """The artifacts written by each stage of a training run."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.name = name
        self.settings = RevisionStore(spark, f"{root}/settings")
        self.mart = StoredTable(spark, f"{root}/mart")
        self.dataset = StoredTable(spark, f"{root}/dataset")
        self.model = RevisionStore(spark, f"{root}/model")
        self.evaluation = StoredTable(spark, f"{root}/evaluation")


class Release(NamedTuple):
    version: str
    threshold: float


class ModelStore:
    """Stores model versions, scoring runs and the published release under one directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.auc_log = RunStore(spark, f"{root}/auc_log")
        self.batch_features = RunStore(spark, f"{root}/batch_features")
        self.predictions = RunStore(spark, f"{root}/predictions")
        self._releases = RevisionStore(spark, f"{root}/published")

    def version(self, name: str) -> ModelVersion:
        return ModelVersion(
            self.spark, f"{self.root}/versions/{validate_name(name)}", name
        )

    def publish(self, release: Release) -> None:
        """Publish a trained version for scoring. To roll back, publish an older version."""
        if not self.version(release.version).model.exists():
            raise EmptyStoreError(f"version {release.version} has no model to publish")
        self._releases.commit(release._asdict())

    def published(self) -> Release:
        if not self._releases.exists():
            raise EmptyStoreError(
                f"no model is published in {self.root}; train one first"
            )
        return Release(**self._releases.newest().manifest)
