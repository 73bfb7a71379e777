"""Compute per-row Shapley values and summarise the feature attributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    row_number,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from lendlens.functions.expressions import equal_width_bin, pearson, quoted
from lendlens.functions.leaf_shapley import explain_batches
from lendlens.functions.reshape import explode_zipped, small_table, string_array_literal
from lendlens.operators.encoding import FEATURES
from lendlens.operators.ensembles import Ensemble, extract_ensemble
from lendlens.operators.models import RiskModel, select_inputs
from lendlens.operators.ordering import top_k
from lendlens.sources.schemas import APPLICANT_ID

CONTRIBUTIONS = "contributions"
INTERACTION_BINS = 10


@dataclass(frozen=True)
class Attributions:
    """Per-application ``features`` and ``contributions`` arrays, both aligned with ``names``.

    Each row holds all features of one application, so derived views need no self-join.
    """

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def _explain(cls, ensemble: Ensemble, df: DataFrame) -> Attributions:
        schema = StructType(list(df.schema))
        schema.add(CONTRIBUTIONS, ArrayType(DoubleType())).add("margin", DoubleType())
        explain_fn = partial(explain_batches, leaves=ensemble.leaves(), column=FEATURES)
        explained = df.mapInArrow(explain_fn, schema)
        base_value = lit(ensemble.base_value())
        return cls(explained.withColumn("base_value", base_value), ensemble.features)

    @classmethod
    def of_ensemble(cls, ensemble: Ensemble, applications: DataFrame) -> Attributions:
        """Compute attributions for an ensemble whose features are columns of ``applications``."""
        values = array(*map(quoted, ensemble.features)).cast("array<double>")
        return cls._explain(
            ensemble, applications.select(APPLICANT_ID, values.alias(FEATURES))
        )

    @classmethod
    def of_model(cls, model: RiskModel, encoded: DataFrame) -> Attributions:
        """Score encoded rows with a fitted tree model and compute their attributions."""
        scored = model.score(encoded).withColumn(FEATURES, select_inputs(model.inputs))
        return cls._explain(extract_ensemble(encoded.sparkSession, model), scored)

    def by_feature(self) -> DataFrame:
        """Explode to one ``feature_value`` and ``contribution`` per application and feature."""
        exploded = explode_zipped(
            feature=string_array_literal(self.names),
            feature_value=col(FEATURES),
            contribution=col(CONTRIBUTIONS),
        )
        other_columns = self.rows.drop(APPLICANT_ID, FEATURES, CONTRIBUTIONS).columns
        return self.rows.select(APPLICANT_ID, exploded, *other_columns)

    def summary(self, k: int) -> DataFrame:
        """Return the top ``k`` features by mean absolute contribution.

        A positive ``direction`` means that high values raise the risk.
        """
        statistics = (
            self.by_feature()
            .groupBy("feature")
            .agg(
                count("*").alias("n_explained"),
                avg(F.abs("contribution")).alias("mean_abs_contribution"),
                pearson(col("feature_value"), col("contribution")).alias("direction"),
            )
        )
        return top_k(
            statistics, k, [desc("mean_abs_contribution"), "feature"], "feature_rank"
        )

    def _focus(self, features: Sequence[str]) -> DataFrame:
        """Explode each row by the given features, adding their position, value and contribution."""
        positions = lit([self.names.index(name) for name in features]).cast(
            "array<int>"
        )
        return self.rows.withColumn("position", explode(positions)).select(
            APPLICANT_ID,
            FEATURES,
            "position",
            get(FEATURES, "position").alias("feature_value"),
            get(CONTRIBUTIONS, "position").alias("contribution"),
        )

    def interactions(self, features: Sequence[str] | None = None) -> DataFrame:
        """Estimate pairwise interactions and flag each feature's strongest partner as ``chosen``.

        Within a narrow bin of a feature's values, the remaining variation in its contribution
        comes from other features. Strength is the absolute correlation between that contribution
        and the partner's value, summed over the bins.
        """
        features = self.names if features is None else features
        value = col("feature_value")
        non_null = self._focus(features).filter(value.isNotNull())
        ranges = non_null.groupBy("position").agg(
            F.min(value).alias("low"), F.max(value).alias("high")
        )
        value_bin = equal_width_bin(value, col("low"), col("high"), INTERACTION_BINS)
        strengths = (
            non_null.join(broadcast(ranges), "position")
            .withColumn("bin", value_bin)
            .select(
                "position",
                "bin",
                "contribution",
                posexplode(FEATURES).alias("other", "x"),
            )
            .groupBy("position", "other", "bin")
            .agg(pearson(col("x"), col("contribution")).alias("r"))
            .groupBy("position", "other")
            .agg(F.sum(F.abs("r")).alias("strength"))
        )
        pairs = small_table(
            self.rows.sparkSession,
            [
                (self.names.index(name), partner_index, name, partner)
                for name in features
                for partner_index, partner in enumerate(self.names)
                if partner != name
            ],
            "position int, other int, feature string, partner string",
        )
        window = Window.partitionBy("feature").orderBy(
            F.round("strength", 6).desc(), "partner"
        )
        return (
            pairs.join(broadcast(strengths), ["position", "other"], "left")
            .select(
                "feature", "partner", coalesce("strength", lit(0.0)).alias("strength")
            )
            .withColumn("chosen", row_number().over(window) == 1)
        )

    def dependence(self, partners: Mapping[str, str | None]) -> DataFrame:
        """Return each given feature's values and contributions, with its partner's values.

        Features not in the model are skipped. A partner that is ``None`` or not in the model
        falls back to the feature with the strongest interaction.
        """
        partners = {
            name: partner for name, partner in partners.items() if name in self.names
        }
        if unpaired := [
            name for name, partner in partners.items() if partner not in self.names
        ]:
            best_pairs = (
                self.interactions(unpaired)
                .filter("chosen")
                .select("feature", "partner")
            )
            partners.update(best_pairs.collect())
        indices = {name: i for i, name in enumerate(self.names)}
        pairs = small_table(
            self.rows.sparkSession,
            [
                (indices[name], indices.get(other), name, other)
                for name, other in partners.items()
            ],
            "position int, other int, feature string, partner string",
        )
        joined = self._focus(list(partners)).join(broadcast(pairs), "position")
        partner_value = get(FEATURES, "other").alias("partner_value")
        return joined.select(
            APPLICANT_ID,
            "feature",
            "feature_value",
            "contribution",
            "partner",
            partner_value,
        )

    def breakdown(self) -> DataFrame:
        """Rank each application's contributions by magnitude; round feature values for display."""
        window = Window.partitionBy(APPLICANT_ID).orderBy(
            F.abs("contribution").desc(), "feature"
        )
        return self.by_feature().withColumns(
            {
                "feature_value": bround("feature_value", 2),
                "contribution_rank": row_number().over(window),
            }
        )
