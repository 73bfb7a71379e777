"""Explain any model by perturbing one input at a time and rescoring.

A row's variants are generated and scored within its partition, so each analysis is one JVM pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    isnull,
    lit,
    sequence,
    shiftright,
    stddev_samp,
    transform,
    when,
    xxhash64,
)

from lendlens.functions.reshape import small_table
from lendlens.operators.encoding import FEATURES, FeatureBounds, Encoding
from lendlens.operators.metrics import PROB, exact_auc
from lendlens.operators.models import RiskModel, build_model_inputs, select_inputs
from lendlens.operators.ordering import assign_slices, running_totals, top_k
from lendlens.operators.sampling import SEED
from lendlens.sources.schemas import APPLICANT_ID, LABEL
from lendlens.sources.scratch import checkpoint

N_PERMUTATIONS = 5
GRID_STEPS = 20

# Sentinel position for the baseline variant. It matches no input, so the row is unchanged.
_BASELINE_POSITION = -1


def _replace_feature(position: Column, value: Column) -> Column:
    return transform(FEATURES, lambda x, i: when(i == position, value).otherwise(x))


def with_permuted_features(
    df: DataFrame, n_permutations: int, seed: int = SEED
) -> DataFrame:
    """Repeat each row per random permutation (``shuffle``), adding permuted features as ``donor``."""
    sort_key = xxhash64(lit(seed), "shuffle", APPLICANT_ID)
    repeated = df.withColumn("shuffle", explode(sequence(lit(0), lit(n_permutations))))
    sliced = assign_slices(repeated, ["shuffle"], shiftright(sort_key, 52))
    numbered = checkpoint(running_totals(sliced, [sort_key], place=lit(1)))
    permuted = numbered.filter("shuffle > 0").select(
        "place", "shuffle", col(FEATURES).alias("donor")
    )
    return (
        numbered.filter("shuffle = 0")
        .select("place", *df.columns)
        .join(permuted, "place")
    )


def _score_permutations(
    model: RiskModel, df: DataFrame, n_permutations: int
) -> DataFrame:
    """Return each row's label and score per permutation and model input ``position``.

    Only model inputs are permuted. Rows whose value is unchanged reuse their baseline score.
    """
    inputs = df.select(APPLICANT_ID, LABEL, select_inputs(model.inputs).alias(FEATURES))
    model = replace(model, inputs=build_model_inputs(model.names))
    position = col("position")
    paired = with_permuted_features(model.score(inputs), n_permutations)
    permuted_value = get("donor", position)
    positions = explode(lit([_BASELINE_POSITION, *range(len(model.inputs))]))
    is_unchanged = permuted_value.eqNullSafe(get(FEATURES, position))
    # Repartition explicitly, or Spark sizes tasks by the small data volume, not the scoring cost.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changed = (
        paired.drop(PROB)
        .repartition(n_partitions, "place", "shuffle")
        .withColumn("position", positions)
        .filter(~is_unchanged)
        .withColumn(FEATURES, _replace_feature(position, permuted_value))
    )
    unchanged = paired.withColumn("position", positions).filter(is_unchanged)
    scored = model.score(changed).unionByName(unchanged)
    return scored.select("position", "shuffle", LABEL, PROB)


def compute_permutation_importance(
    model: RiskModel, df: DataFrame, n_permutations: int = N_PERMUTATIONS
) -> DataFrame:
    """Rank the model's inputs by the mean drop in AUC when each is permuted across rows."""
    position = col("position")
    inputs = build_model_inputs(model.names)
    base_auc = F.max(when(position == _BASELINE_POSITION, col("auc"))).over(
        Window.partitionBy("shuffle")
    )
    feature_names = small_table(df.sparkSession, inputs, "position int, feature string")
    auc_drops = (
        exact_auc(
            _score_permutations(model, df, n_permutations), ["position", "shuffle"]
        )
        .withColumns(
            {"base_auc": base_auc, "n_rows": col("n_positive") + col("n_negative")}
        )
        .withColumn("drop", col("base_auc") - col("auc"))
        .join(broadcast(feature_names), "position")
        .groupBy("feature", "n_rows", "base_auc")
        .agg(avg("drop").alias("mean_drop"), stddev_samp("drop").alias("std_drop"))
    )
    return top_k(
        auc_drops, len(model.inputs), [desc("mean_drop"), "feature"], "importance_rank"
    )


def partial_dependence(
    model: RiskModel,
    df: DataFrame,
    encoding: Encoding,
    ranges: Sequence[FeatureBounds],
    steps: int = GRID_STEPS,
) -> DataFrame:
    """Compute the mean probability with each column fixed at evenly spaced values in its range.

    ``ranges`` are in original units. Columns that are not model inputs leave the mean unchanged.
    """
    bounds_by_column = {
        fitted.column: (i, fitted) for i, fitted in enumerate(encoding.bounds)
    }
    points = [(None, None, None, _BASELINE_POSITION, None)]
    for column, low, high in ranges:
        position, bounds = bounds_by_column.get(column, (_BASELINE_POSITION, None))
        for point_no in range(steps + 1) if low is not None else ():
            value = low + (high - low) * point_no / steps
            points.append(
                (
                    column,
                    point_no,
                    value,
                    position,
                    bounds and bounds.scaled_value(value),
                )
            )
    schema = "variant int, feature string, point_no int, grid_value double"
    grid = small_table(
        df.sparkSession, [(i, *p[:3]) for i, p in enumerate(points)], schema
    )
    *_, positions, values = map(list, zip(*points))
    scaled_value = get(lit(values).cast("array<double>"), "variant")
    scored = model.score_variants(df.select(FEATURES), positions, scaled_value)
    base_prob = F.max(when(isnull("feature"), col("mean_prob"))).over(
        Window.partitionBy("n_rows")
    )
    return (
        scored.select("variant", PROB)
        .join(broadcast(grid), "variant")
        .groupBy("feature", "point_no", "grid_value")
        .agg(count("*").alias("n_rows"), avg(PROB).alias("mean_prob"))
        .withColumn("base_prob", base_prob)
        .filter(col("feature").isNotNull())
    )
