"""Tests for bureau file parsing. The data is synthetic; most lines are intentionally malformed."""

import pytest

from lendlens.sources import deliveries
from lendlens.sources.schemas import BUREAU_FILES
from tests.comparison import collect_sorted_rows
from tests.made_up import make_raw_table

HEADER = (
    'credit_type,"sk_id_curr",note,sk_id_bureau,credit_day_overdue,amt_credit_sum_debt'
)
VALUE_COLUMNS = (
    "credit_type",
    "sk_id_curr",
    "sk_id_bureau",
    "credit_day_overdue",
    "amt_credit_sum_debt",
)
LONG_TEXT = 'a,""' * 20_000

ACCEPTED = {
    "Car,1,x,2,3,4.50": ("Car", 1, 2, 3, 4.5),
    '"Car, ""used""",1,,"2",-0,-4': ('Car, "used"', 1, 2, 0, -4.0),
    ' Crédit\\ ,1,,2,NaN,""': (" Crédit\\ ", 1, 2, None, None),
    "NaN,9223372036854775807,,007,-2147483648,": (None, 2**63 - 1, 7, -(2**31), None),
    "nan,1,,2,,": ("nan", 1, 2, None, None),
    f'"{LONG_TEXT}",1,,2,,': (LONG_TEXT.replace('""', '"'), 1, 2, None, None),
}
REJECTED = {
    "Car,1,x,2,3": "bad_shape",
    "Car,1,x,2,3,4,": "bad_shape",
    '"Car,1,x,2,3,4': "bad_shape",
    '"Car"s,1,x,2,3,4': "bad_shape",
    'Ca"r,1,x,2,3,4': "bad_shape",
    " ": "bad_shape",
    "Car,1,x,2,3.0,4": "bad_number",
    "Car,1,x,2, 3,4": "bad_number",
    "Car,1,x,2,+3,4": "bad_number",
    "Car,1,x,2,٣,4": "bad_number",
    "Car,1,x,2,2147483648,4": "bad_number",
    "Car,9223372036854775808,x,2,3,4": "bad_number",
    "Car,1,x,2,3,4.": "bad_number",
    "Car,1,x,2,3,1e3": "bad_number",
    "Car,1,x,2,3," + "9" * 400: "bad_number",
    "Car,,x,2,three,4": "bad_number",
    "Car,,x,2,3,4": "missing_key",
    "Car,1,x,NaN,3,4": "missing_key",
}


def make_bureau_files(spark, *files):
    return make_raw_table(spark, BUREAU_FILES, "file_id file_name csv_text", *files)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_lines_are_parsed_by_header_name_or_rejected_with_reason(spark, ending):
    lines = [HEADER, *ACCEPTED, "", *REJECTED, ""]
    parsed_df = deliveries.parse_deliveries(
        make_bureau_files(spark, (1, "a.csv", ending.join(lines)))
    )
    accepted_df = deliveries.get_accepted_reports(parsed_df).select(
        "line_no", "credit_active", *VALUE_COLUMNS
    )
    assert collect_sorted_rows(accepted_df) == [
        (lines.index(line) + 1, None, *values) for line, values in ACCEPTED.items()
    ]
    assert collect_sorted_rows(deliveries.get_rejected_lines(parsed_df)) == [
        (1, lines.index(line) + 1, line, reason) for line, reason in REJECTED.items()
    ]


def test_only_completed_files_with_data_produce_rows(spark):
    text = "sk_id_bureau,sk_id_curr\n1,2"
    files_df = make_bureau_files(
        spark,
        (1, "a.csv.tmp", text),
        (2, "a.CSV", text),
        (3, "a.csv", None),
        (4, "a.csv", ""),
        (5, "a.csv", "sk_id_bureau,sk_id_curr\n"),
        (6, "a.csv", text),
        (7, "a.csv", '"' + text),
        (8, "a.csv", text.upper()),
    )
    parsed_df = deliveries.parse_deliveries(files_df).select("file_id", "reject_reason")
    assert collect_sorted_rows(parsed_df) == [
        (6, None),
        (7, "bad_shape"),
        (8, "missing_key"),
    ]


def test_latest_file_is_lexicographically_last_match(spark):
    names = [
        "b_1.csv",
        "b_2.csv",
        "b_2.csv",
        "b_10.csv",
        "b_3.csv.tmp",
        "c_9.csv",
        "d_.csv",
    ]
    files_df = make_bureau_files(
        spark, *((i, name, None) for i, name in enumerate(names))
    )
    assert deliveries.get_latest_file(files_df, "b_") == (2, "b_2.csv")
    with pytest.raises(FileNotFoundError, match="d_<version>.csv"):
        deliveries.get_latest_file(files_df, "d_")
