from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from lendlens.sources.csv_files import read_csv, write_csv
from lendlens.sources.schemas import BUREAU, POS_CASH_BALANCE, MissingColumnsError
from lendlens.sources.tables import read_table
from tests.comparison import collect_sorted_rows

# Synthetic strings that tend to break CSV writers and readers.
EDGE_CASE_STRINGS = [
    " padded ",
    " ",
    "a,b",
    '"',
    '""',
    'say "no"',
    "back\\",
    '\\"',
    "two\nlines",
    "\n",
    "carriage\rreturn",
    "both\r\nendings\r\n",
    "#hash",
    "tab\t",
    "null",
    "NaN",
    "007",
    "森ки😀é",
    "x" * 100_000,
]

SMALL_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": "1000"}


@pytest.fixture(
    params=[{}, SMALL_PARTITION_SETTINGS], ids=["whole files", "split files"]
)
def any_task_size(request, configure):
    configure(request.param)


@pytest.mark.parametrize(
    "columns", [("text", "id", "x", "flag"), ("flag", "x", "id", "text")]
)
@pytest.mark.usefixtures("any_task_size")
def test_round_trip_preserves_values_and_types(spark, table, tmp_path, columns):
    rows = [
        (2**62 + i, text, 0.1 + i / 3e300, i % 2 == 0)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    rows += [
        (1, None, 5e-324, None),
        (2, "a", 1.7976931348623157e308, True),
        (None,) * 4,
    ]
    df = table(rows, "id bigint, text string, x double, flag boolean")
    write_csv(df.select(*columns).coalesce(2), str(tmp_path / "t"))
    loaded_df = read_csv(spark, str(tmp_path / "t"), dict(df.dtypes))
    assert loaded_df.dtypes == df.dtypes
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)


@pytest.mark.parametrize("line_breaks", ["", "\r", "\r\n"])
def test_round_trip_preserves_control_characters(spark, table, tmp_path, line_breaks):
    texts = [
        "".join(chars) for chars in product(f'a,"\\ \0\ufeff{line_breaks}', repeat=4)
    ]
    df = table(
        zip(texts, range(len(texts)), texts), "first string, id int, last string"
    )
    write_csv(df, str(tmp_path / "t"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t"), dict(df.dtypes))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("line_breaks", ["", "\r", "\r\n"])
def test_file_splitting_preserves_control_characters(
    spark, table, configure, tmp_path, line_breaks
):
    configure(SMALL_PARTITION_SETTINGS)
    texts = ["".join(chars) for chars in product(f'a,"\\ \0{line_breaks}', repeat=4)]
    df = table(
        zip(texts, range(len(texts)), texts), "first string, id int, last string"
    )
    write_csv(df, str(tmp_path / "t"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t"), dict(df.dtypes))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("note", ["a, b", 'a\n"b"\r\n\nc', "long\n" * 500], ids=len)
def test_large_file_is_split_into_multiple_partitions(
    spark, configure, tmp_path, note, ending
):
    configure(
        {
            **SMALL_PARTITION_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    escaped_note = note.replace('"', '""')
    lines = [
        "\ufeffID,note",
        *(f'{i},"{escaped_note}"' for i in range(300 if len(note) < 99 else 9)),
        "",
    ]
    (tmp_path / "a 5%.csv").write_bytes(ending.join([*lines, ""]).encode())
    loaded_df = read_csv(spark, str(tmp_path), {"id": "int", "note": "string"})
    assert collect_sorted_rows(loaded_df) == [(i, note) for i in range(len(lines) - 2)]
    assert collect_sorted_rows(loaded_df.filter("id = 7")) == [(7, note)]
    assert len(set(loaded_df.select(spark_partition_id()).collect())) > 2


def test_unescaped_quote_does_not_affect_other_files(spark, configure, tmp_path):
    configure(
        {
            **SMALL_PARTITION_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    notes_by_file = {
        "stray": ['5" disk'],
        "breaks": ['"a\nb"'],
        "both": ['5" disk', '"a\nb"'],
    }
    for name, notes in notes_by_file.items():
        lines = "".join(f"{name},{note}\n" for note in notes * 301)
        (tmp_path / f"{name}.csv").write_text(f"file,note\n{lines}")
    loaded_df = read_csv(spark, str(tmp_path), {"file": "string", "note": "string"})
    expected = [
        (name, note.strip('"'))
        for name, notes in notes_by_file.items()
        for note in notes * 301
    ]
    assert collect_sorted_rows(loaded_df) == sorted(expected)
    file_partitions = set(loaded_df.select("file", spark_partition_id()).collect())
    partition_counts = Counter(name for name, _ in file_partitions)
    assert (
        partition_counts["both"]
        == 1
        < min(partition_counts["stray"], partition_counts["breaks"])
    )


@pytest.mark.parametrize("text", ['a,b\ntwo,"x\ny"\n', 'b,a\n1,"x\ny"\n'])
def test_split_file_raises_on_malformed_number_or_header_mismatch(
    spark, configure, tmp_path, text
):
    configure(SMALL_PARTITION_SETTINGS)
    (tmp_path / "1.csv").write_text("a,b\n" + '1,"x\ny"\n' * 400)
    (tmp_path / "2.csv").write_text(text + '1,"x\ny"\n' * 300)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "string"}).collect()


def test_empty_string_and_nan_round_trip_as_null(spark, table, tmp_path):
    df = table([(1, "", float("nan"))], "id int, text string, x double")
    write_csv(df, str(tmp_path / "t"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t"), dict(df.dtypes))
    ) == [(1, None, None)]


def test_read_table_matches_names_case_insensitively_and_keeps_extra_columns(
    spark, tmp_path
):
    text = "SK_DPD,NOTE,MONTHS_BALANCE,SK_ID_CURR,SK_ID_PREV\r\n3,01,-1,2,1\r\n"
    (tmp_path / "POS_CASH_balance.csv").write_bytes(text.encode())
    loaded_df = read_table(spark, str(tmp_path), POS_CASH_BALANCE)
    assert loaded_df.dtypes == [*POS_CASH_BALANCE.types.items(), ("note", "string")]
    assert collect_sorted_rows(loaded_df) == [(1, 2, -1, 3, "01")]


def test_error_names_missing_column_or_table(spark, table, tmp_path):
    (tmp_path / "pos_cash_balance.csv").write_text(
        "sk_id_prev,sk_id_curr,sk_dpd\n1,2,3\n"
    )
    with pytest.raises(MissingColumnsError, match="months_balance"):
        read_table(spark, str(tmp_path), POS_CASH_BALANCE)
    with pytest.raises(FileNotFoundError, match="bureau.parquet"):
        read_table(spark, str(tmp_path), BUREAU)
    table([(1,)], "sk_id_bureau bigint").write.parquet(str(tmp_path / "bureau.parquet"))
    with pytest.raises(MissingColumnsError, match="credit_active"):
        read_table(spark, str(tmp_path), BUREAU)


@pytest.mark.parametrize("second_file", ["a,b\n1,two\n", "b,a\n2,1\n"])
def test_raises_on_malformed_number_or_header_mismatch(spark, tmp_path, second_file):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


@pytest.mark.usefixtures("any_task_size")
def test_gzip_reduces_file_size_and_preserves_rows(spark, table, tmp_path):
    df = table(enumerate(EDGE_CASE_STRINGS * 20), "id int, text string")
    write_csv(df.coalesce(2), str(tmp_path / "t"), gzip=True)
    sizes = [file.stat().st_size for file in (tmp_path / "t").glob("part-*")]
    assert min(sizes) > 1000 and sum(sizes) < 100_000
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t"), dict(df.dtypes))
    ) == collect_sorted_rows(df)
