"""Tests for the training and scoring jobs, from raw tables to stored predictions."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from lendlens.plans import lookups, scoring
from lendlens.plans.ingestion import BureauStore
from lendlens.sources.model_store import ModelStore
from lendlens.sources.stores import EmptyStoreError


def test_explain_scores_requires_published_model(spark, tiny_dir, tmp_path):
    with pytest.raises(EmptyStoreError, match="no model is published"):
        lookups.explain_scores(ModelStore(spark, str(tmp_path)), tiny_dir, [1])
