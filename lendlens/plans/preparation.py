"""Reports for each preprocessing step between the feature mart and the model inputs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, sequence, try_divide

from lendlens.functions.reshape import (
    explode_zipped,
    melt,
    small_table,
    string_array_literal,
)
from lendlens.operators import encoding, pruning, sampling
from lendlens.operators.categories import find_frequent_categories, fit_vocabulary
from lendlens.operators.correlation import correlate
from lendlens.operators.encoding import FEATURES, Encoding, CategoryLevel
from lendlens.operators.pruning import ColumnSelection, NullCounts
from lendlens.operators.sampling import EXPERIMENT_SPLIT_FRACTIONS, SPLIT
from lendlens.operators.selection import FeatureRanking
from lendlens.plans.cleaning import cleaned_applications
from lendlens.plans.features import scoring_mart, training_mart
from lendlens.plans.training import N_FEATURES
from lendlens.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    LABEL,
    get_columns_by_role,
)
from lendlens.sources.scratch import new_scratch_path
from lendlens.sources.stores import RevisionStore, StoredTable
from lendlens.sources.tables import read_table

SAMPLE_PER_CLASS = 2000

# Columns used to check that strings, numbers and nulls survive a split's write/read round trip.
SPOT_CHECK_COLUMNS = ("organization_type", "amt_credit", "ext_source_2", "ext_source_3")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATION_TRAIN).select(APPLICANT_ID, LABEL)


def _build_mart_and_select_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ColumnSelection]:
    """Return the training mart, materialized for column pruning, and its column selection."""
    mart_table = StoredTable(spark, new_scratch_path(spark, "mart"))
    mart_table.write(training_mart(spark, data_dir))
    mart = mart_table.read()
    return mart, ColumnSelection.fit(mart)


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories of each nominal column that occur in more than 2% of rows."""
    applications = read_table(spark, data_dir, APPLICATION_TRAIN)
    frequent = find_frequent_categories(
        applications, get_columns_by_role(applications.dtypes, "nominal")
    )
    return frequent.withColumn("category_rank", col("category_rank").cast("int"))


def drop_single_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which nominal columns are dropped for having only one frequent category."""
    applications = read_table(spark, data_dir, APPLICATION_TRAIN)
    vocabulary = fit_vocabulary(
        applications, get_columns_by_role(applications.dtypes, "nominal")
    )
    dropped = pruning.find_single_category_columns(vocabulary)
    rows = [
        (name, len(categories), name in dropped)
        for name, categories in vocabulary.items()
    ]
    return small_table(
        spark, rows, "column_name string, n_frequent int, dropped boolean"
    )


def drop_heavy_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feature columns are dropped for being more than 40% null."""
    mart = training_mart(spark, data_dir)
    null_counts = NullCounts.of(
        mart, get_columns_by_role(mart.dtypes, "nominal", "numeric")
    )
    dropped = null_counts.sparse_columns()
    rows = [
        (name, n, null_counts.allowance(), name in dropped)
        for name, n in null_counts.by_column.items()
    ]
    return small_table(
        spark,
        rows,
        "column_name string, n_null bigint, max_null bigint, dropped boolean",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between numeric features over pairwise-complete rows."""
    mart = training_mart(spark, data_dir)
    matrix = correlate(mart, get_columns_by_role(mart.dtypes, "numeric"))
    rows = [(*pair, *correlation) for pair, correlation in matrix.items()]
    return small_table(
        spark,
        rows,
        "column_a string, column_b string, n_pairs bigint, pearson_r double",
    )


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric features that are highly correlated with an earlier feature, and name it."""
    mart = training_mart(spark, data_dir)
    numeric_columns = get_columns_by_role(mart.dtypes, "numeric")
    matrix = correlate(mart, numeric_columns)
    dropped_by = pruning.find_correlated_columns(matrix, numeric_columns)
    pearson_r = {
        name: matrix[retained_name, name].pearson_r
        for name, retained_name in dropped_by.items()
    }
    return small_table(
        spark,
        [
            (
                name,
                column_no,
                name in dropped_by,
                dropped_by.get(name),
                pearson_r.get(name),
            )
            for column_no, name in enumerate(numeric_columns, start=1)
        ],
        "column_name string, column_no int, dropped boolean, dropped_by string, pearson_r double",
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dropping applications with missing features would shift the class balance."""
    mart, selection = _build_mart_and_select_columns(spark, data_dir)
    class_stats = (
        mart.select(
            LABEL, encoding.count_missing(array(*selection.numeric)).alias("n_missing")
        )
        .groupBy(LABEL)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("n_missing") == 0).alias("n_complete"),
            F.sum("n_missing").alias("n_missing_values"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per class.
    global_window = Window.partitionBy()
    return class_stats.withColumns(
        {
            "share_before": try_divide("n_rows", F.sum("n_rows").over(global_window)),
            "share_after": try_divide(
                "n_complete", F.sum("n_complete").over(global_window)
            ),
        }
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign applications to a deterministic 80/10/10 split, stratified by label."""
    return sampling.assign_splits(
        _read_labels(spark, data_dir), EXPERIMENT_SPLIT_FRACTIONS
    )


def split_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write applications partitioned by split, reload each split and union them with fold tags."""
    applications = read_table(spark, data_dir, APPLICATION_TRAIN)
    store = StoredTable(spark, new_scratch_path(spark, "splits"))
    store.write(
        sampling.assign_splits(applications, EXPERIMENT_SPLIT_FRACTIONS), [SPLIT]
    )
    stored_df = store.read()
    folds = sampling.union_folds(
        {
            split: sampling.filter_splits(stored_df, split)
            for split in EXPERIMENT_SPLIT_FRACTIONS
        }
    )
    return folds.select(APPLICANT_ID, SPLIT, "fold", LABEL, *SPOT_CHECK_COLUMNS)


def class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a balanced sample of 2,000 applications per class, capped at the minority class size."""
    labels = _read_labels(spark, data_dir)
    class_counts = sampling.count_by_class(labels)
    n_per_class = min([SAMPLE_PER_CLASS, *class_counts.values()])
    sample = sampling.sample_stratified(
        labels, dict.fromkeys(class_counts, n_per_class)
    )
    return sample.select(LABEL, col("draw_no").cast("int"), APPLICANT_ID)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and balanced weight of each class."""
    class_counts = sampling.count_by_class(_read_labels(spark, data_dir))
    rows = [
        (label, class_counts[label], weight)
        for label, weight in sampling.compute_balanced_weights(class_counts).items()
    ]
    return small_table(spark, rows, f"{LABEL} int, n_class bigint, class_weight double")


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training application with its balanced class weight."""
    labels = _read_labels(spark, data_dir)
    class_counts = sampling.count_by_class(labels)
    return labels.withColumns(
        {
            "n_class": sampling.lookup_by_class(class_counts, "bigint"),
            "sample_weight": sampling.lookup_by_class(
                sampling.compute_balanced_weights(class_counts), "double"
            ),
        }
    )


def _fit_application_levels(spark: SparkSession, data_dir: str) -> list[CategoryLevel]:
    applications = cleaned_applications(spark, data_dir)
    string_columns = [
        name for name, data_type in applications.dtypes if data_type == "string"
    ]
    return encoding.fit_levels(
        applications, fit_vocabulary(applications, string_columns)
    )


def encoder_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one-hot encoded categories of each string column with their feature names."""
    rows = [
        (*level, level.feature) for level in _fit_application_levels(spark, data_dir)
    ]
    return small_table(
        spark, rows, "column_name string, category string, level_no int, feature string"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scoring batch's string columns, one row per application and level."""
    levels = _fit_application_levels(spark, data_dir)
    indicators = explode_zipped(
        column_name=string_array_literal([level.column for level in levels]),
        level_no=lit([level.number for level in levels]).cast("array<int>"),
        feature=string_array_literal([level.feature for level in levels]),
        is_set=array(*(level.is_set() for level in levels)).cast("array<int>"),
    )
    return read_table(spark, data_dir, APPLICATION_TEST).select(
        APPLICANT_ID, indicators
    )


def scaled_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the scoring batch's numeric columns using bounds from the training data."""
    numeric_columns = APPLICATION_TEST.columns_of("double")
    bounds = encoding.fit_bounds(
        read_table(spark, data_dir, APPLICATION_TRAIN), numeric_columns
    )
    batch = read_table(spark, data_dir, APPLICATION_TEST).selectExpr(
        APPLICANT_ID, *numeric_columns
    )
    return encoding.scale(batch, bounds)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled scoring batch in long format, one row per application and column."""
    long_df = melt(scaled_batch(spark, data_dir), APPLICANT_ID)
    return long_df.selectExpr(APPLICANT_ID, "column_name", "num_value AS scaled_value")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoding on the training data, save and reload it, then encode the scoring batch."""
    store = RevisionStore(spark, new_scratch_path(spark, "encoding"))
    store.commit(asdict(Encoding.fit(*_build_mart_and_select_columns(spark, data_dir))))
    encoder = Encoding.from_dict(store.newest().manifest)
    exploded_features = explode_zipped(
        feature_no=sequence(lit(1), lit(len(encoder.names))),
        feature=string_array_literal(encoder.names),
        feature_value=col(FEATURES),
    )
    return encoder.apply(scoring_mart(spark, data_dir), [APPLICANT_ID]).select(
        APPLICANT_ID, exploded_features
    )


def select_features(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Report each candidate feature's importance and whether it is selected for production."""
    mart, selection = _build_mart_and_select_columns(spark, data_dir)
    encoder = Encoding.fit(mart, selection)
    ranking = FeatureRanking.fit(
        encoder.apply(mart, [APPLICANT_ID, LABEL]), encoder.names
    )
    selected_indices = {entry.position for entry in ranking.selected(n_features)}
    return small_table(
        spark,
        [
            (
                i + 1,
                name,
                ranking.n_complete,
                ranking.importances[i],
                i in selected_indices,
            )
            for i, name in enumerate(ranking.names)
        ],
        "feature_no int, feature string, n_complete bigint, importance double, selected boolean",
    )
