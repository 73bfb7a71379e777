"""Names, types, keys and column roles of the raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

APPLICANT_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
LABEL = "target"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Fail fast and list missing columns, which Spark would ignore or fill with nulls."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


@dataclass(frozen=True)
class TableSchema:
    """Schema of a raw table: its SQL types in column order and its natural key."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def columns_of(self, *data_types: str) -> list[str]:
        return [
            name for name, data_type in self.types.items() if data_type in data_types
        ]


def _columns_with_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


# Application columns describing the loan, applicant, employer and building.
_APPLICATION_FIELDS = {
    **_columns_with_type(
        "string",
        """
        name_contract_type code_gender flag_own_car flag_own_realty name_type_suite
        name_income_type name_education_type name_family_status name_housing_type occupation_type
        weekday_appr_process_start organization_type
        fondkapremont_mode housetype_mode wallsmaterial_mode emergencystate_mode
        """,
    ),
    **_columns_with_type(
        "int",
        """
        flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email
        region_rating_client region_rating_client_w_city
        reg_region_not_live_region reg_region_not_work_region live_region_not_work_region
        reg_city_not_live_city reg_city_not_work_city live_city_not_work_city
        flag_document_2 flag_document_3 flag_document_4 flag_document_5 flag_document_6
        flag_document_7 flag_document_8 flag_document_9 flag_document_10 flag_document_11
        flag_document_12 flag_document_13 flag_document_14 flag_document_15 flag_document_16
        flag_document_17 flag_document_18 flag_document_19 flag_document_20 flag_document_21
        """,
    ),
    **_columns_with_type(
        "double",
        """
        cnt_children amt_income_total amt_credit amt_annuity amt_goods_price
        region_population_relative days_birth days_employed days_registration days_id_publish
        own_car_age cnt_fam_members hour_appr_process_start
        ext_source_1 ext_source_2 ext_source_3

        apartments_avg basementarea_avg years_beginexpluatation_avg years_build_avg
        commonarea_avg elevators_avg entrances_avg floorsmax_avg floorsmin_avg landarea_avg
        livingapartments_avg livingarea_avg nonlivingapartments_avg nonlivingarea_avg
        apartments_mode basementarea_mode years_beginexpluatation_mode years_build_mode
        commonarea_mode elevators_mode entrances_mode floorsmax_mode floorsmin_mode landarea_mode
        livingapartments_mode livingarea_mode nonlivingapartments_mode nonlivingarea_mode
        apartments_medi basementarea_medi years_beginexpluatation_medi years_build_medi
        commonarea_medi elevators_medi entrances_medi floorsmax_medi floorsmin_medi landarea_medi
        livingapartments_medi livingarea_medi nonlivingapartments_medi nonlivingarea_medi
        totalarea_mode

        obs_30_cnt_social_circle def_30_cnt_social_circle
        obs_60_cnt_social_circle def_60_cnt_social_circle
        days_last_phone_change
        amt_req_credit_bureau_hour amt_req_credit_bureau_day amt_req_credit_bureau_week
        amt_req_credit_bureau_mon amt_req_credit_bureau_qrt amt_req_credit_bureau_year
        """,
    ),
}

APPLICATION_TRAIN = TableSchema(
    "application_train",
    {APPLICANT_ID: "bigint", LABEL: "int", **_APPLICATION_FIELDS},
    key=(APPLICANT_ID,),
)

APPLICATION_TEST = TableSchema(
    "application_test",
    {APPLICANT_ID: "bigint", **_APPLICATION_FIELDS},
    key=(APPLICANT_ID,),
)

BUREAU = TableSchema(
    "bureau",
    {
        BUREAU_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "credit_active": "string",
        "credit_currency": "string",
        "credit_type": "string",
        "days_credit_update": "int",
        "credit_day_overdue": "int",
        "days_credit_enddate": "double",
        "days_enddate_fact": "double",
        "amt_credit_max_overdue": "double",
        "amt_credit_sum_debt": "double",
    },
    key=(BUREAU_LOAN_ID,),
)

BUREAU_BALANCE = TableSchema(
    "bureau_balance",
    {BUREAU_LOAN_ID: "bigint", "months_balance": "int", "status": "string"},
    key=(BUREAU_LOAN_ID, "months_balance"),
)

BUREAU_FILES = TableSchema(
    "bureau_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
    key=("file_id",),
)

PREVIOUS_APPLICATION = TableSchema(
    "previous_application",
    {
        PREVIOUS_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "name_contract_type": "string",
        "flag_last_appl_per_contract": "string",
        "name_contract_status": "string",
        "days_decision": "int",
        "amt_credit": "double",
        "nflag_insured_on_approval": "double",
        "days_first_drawing": "double",
        "days_first_due": "double",
        "days_last_due_1st_version": "double",
        "days_last_due": "double",
        "days_termination": "double",
        "amt_application": "double",
        "rate_interest_primary": "double",
        "cnt_payment": "double",
        "name_client_type": "string",
        "name_cash_loan_purpose": "string",
    },
    key=(PREVIOUS_LOAN_ID,),
)

POS_CASH_BALANCE = TableSchema(
    "pos_cash_balance",
    {
        PREVIOUS_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "months_balance": "int",
        "sk_dpd": "int",
    },
    key=(PREVIOUS_LOAN_ID, "months_balance"),
)

INSTALLMENTS_PAYMENTS = TableSchema(
    "installments_payments",
    {
        PREVIOUS_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "num_instalment_number": "int",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    key=(PREVIOUS_LOAN_ID, "num_instalment_number"),
)

APPLICATION_TABLES = (APPLICATION_TRAIN, APPLICATION_TEST)
HISTORY_TABLES = (
    BUREAU,
    BUREAU_BALANCE,
    PREVIOUS_APPLICATION,
    POS_CASH_BALANCE,
    INSTALLMENTS_PAYMENTS,
)
RAW_TABLES = (*APPLICATION_TABLES, *HISTORY_TABLES)

# Flags and ratings are stored as numbers but are categorical.
_NUMERIC_CODED_COLUMNS = frozenset(
    [*APPLICATION_TEST.columns_of("int"), "nflag_insured_on_approval"]
)
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def is_numeric_type(data_type: str) -> bool:
    return data_type in _NUMERIC_TYPES or data_type.startswith("decimal")


def get_column_role(name: str, data_type: str) -> str:
    """Classify a raw or derived column as 'key', 'label', 'nominal' or 'numeric'."""
    if name.startswith("sk_id_"):
        return "key"
    if name == LABEL:
        return "label"
    return (
        "numeric"
        if is_numeric_type(data_type) and name not in _NUMERIC_CODED_COLUMNS
        else "nominal"
    )


def get_columns_by_role(dtypes: Iterable[tuple[str, str]], *roles: str) -> list[str]:
    """Return the columns in ``DataFrame.dtypes`` with any of the given roles, in schema order."""
    return [
        name for name, data_type in dtypes if get_column_role(name, data_type) in roles
    ]
