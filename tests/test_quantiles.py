import json
from dataclasses import asdict
from itertools import zip_longest

import numpy as np

from lendlens.functions.reshape import ColumnSet
from lendlens.operators import outliers
from lendlens.operators.outliers import Fences, OutlierTreatment
from lendlens.operators.quantiles import exact_quantiles
from tests.comparison import collect_sorted_rows


def test_quantiles_are_exact_across_distributions(table):
    rng = np.random.default_rng(1)
    series = [
        rng.normal(size=1001),
        rng.choice([-1, 1], 801) * 10.0 ** rng.uniform(-300, 300, 801),
        1e9 + rng.integers(0, 5, 901) * np.spacing(1e9),
        np.concatenate([1 + np.arange(600) * 2.0**-52, [1.001]]),
        np.where(rng.random(1001) < 0.6, 0.0, rng.exponential(size=1001)),
        np.array([-0.0, 0.0, 5e-324, -5e-324, 1.7e308]),
        np.array([4.0]),
        np.array([]),
    ]
    rows = zip_longest(*(values.tolist() for values in series))
    wide_df = table(rows, ", ".join(f"c{i} double" for i in range(len(series))))
    probabilities = (0, 0.25, 0.5, 0.75, 1)
    assert exact_quantiles(ColumnSet({"t": wide_df}), probabilities) == {
        i: tuple(np.quantile(values, probabilities))
        for i, values in enumerate(series)
        if len(values)
    }


def test_fences_use_interpolated_quartiles(table):
    df = table(
        [(x, None) for x in (1.0, 2.0, 3.0, 100.0, None)], "x double, empty double"
    )
    fences = outliers.fit_fences(df, ["x", "empty"])
    assert fences == {"x": Fences(-36.5, 65.5)}
    capped_df = outliers.cap_outliers(df, fences).select("x")
    assert collect_sorted_rows(capped_df) == [(None,), (1,), (2,), (3,), (65.5,)]
    assert df.filter(outliers.within("x", Fences(1, 3))).count() == 3
    assert df.filter(outliers.within("x", None)).count() == 0


def test_deserialized_treatment_drops_outliers_in_training_and_flags_them_in_scoring(
    table,
):
    rows = [(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (100.0, 1e6), (None, 1e6)]
    applications_df = table(rows, "amt_income_total double, amt_credit double")
    fitted = OutlierTreatment.fit(applications_df, ["amt_credit"])
    treatment = OutlierTreatment.from_dict(json.loads(json.dumps(asdict(fitted))))
    assert treatment == OutlierTreatment(
        Fences(-36.5, 65.5), {"amt_credit": Fences(0, 40)}
    )
    assert collect_sorted_rows(treatment.for_training(applications_df)) == rows[:3]
    assert collect_sorted_rows(treatment.for_scoring(applications_df)) == [
        (None, 40, False),
        (1, 10, False),
        (2, 20, False),
        (3, 30, False),
        (100, 40, True),
    ]
