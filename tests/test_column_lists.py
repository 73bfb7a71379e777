"""Check column lists shared by the reports and their SQL, as parity tests cannot verify them."""

from lendlens.operators.cleaning import PLAN_DAY_COLUMNS, UNINFORMATIVE_COLUMNS
from lendlens.operators.outliers import CAPPED_COLUMNS
from lendlens.plans.exploration import (
    EXTERNAL_PREFIXES,
    PAST_DAY_COLUMNS,
    MONITORED_COLUMNS,
)

PLAN_DAYS = "days_first_drawing days_first_due days_last_due_1st_version days_last_due days_termination"


def columns_by_table(schema_columns):
    return {schema.name: " ".join(columns) for schema, columns in schema_columns}


def test_uninformative_columns():
    assert len(UNINFORMATIVE_COLUMNS) == 26
    assert set(UNINFORMATIVE_COLUMNS) == {
        *(
            f"{n}_mode"
            for n in ("housetype", "wallsmaterial", "fondkapremont", "emergencystate")
        ),
        "flag_mobil",
        "flag_cont_mobile",
        *(f"flag_document_{n}" for n in range(2, 22) if n not in (3, 6, 8)),
        *(f"amt_req_credit_bureau_{period}" for period in ("hour", "day", "week")),
    }


def test_capped_columns():
    assert " ".join(CAPPED_COLUMNS) == (
        "amt_credit amt_annuity amt_goods_price years_beginexpluatation_avg entrances_avg "
        "years_build_mode obs_60_cnt_social_circle obs_30_cnt_social_circle"
    )


def test_external_prefixes():
    assert " ".join(EXTERNAL_PREFIXES) == (
        "ext_source_ apartments_ basementarea_ years_beginexpluatation_ years_build_ commonarea_ "
        "elevators_ entrances_ floorsmax_ floorsmin_ landarea_ livingapartments_ livingarea_ "
        "nonlivingapartments_ nonlivingarea_ totalarea_"
    )


def test_plan_and_past_day_columns():
    assert " ".join(PLAN_DAY_COLUMNS) == PLAN_DAYS
    assert columns_by_table(PAST_DAY_COLUMNS) == {
        "application_train": "days_employed",
        "bureau": "days_credit_update",
        "previous_application": PLAN_DAYS,
    }


def test_monitored_columns():
    assert columns_by_table(MONITORED_COLUMNS) == {
        "bureau": "days_credit_update credit_day_overdue days_credit_enddate days_enddate_fact",
        "previous_application": "days_last_due",
        "pos_cash_balance": "sk_dpd",
    }
