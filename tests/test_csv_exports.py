import csv
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.sources import csv_exports
from parcelscope.sources.csv_exports import find_exports, read_export, write_export
from parcelscope.sources.scratch import materialize
from tests.support import rows, settings

SCHEMA = StructType().add("a", "string").add("n", "long").add("b", "string")

# Synthetic field values covering CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "ends\\",
        "lf\nlf",
        "crlf\r\ncrlf",
        "cr\rcr",
    ),
    *(
        "\n\n",
        "  padded  ",
        " ",
        "\t",
        "#hash",
        "NULL",
        "NA",
        "ação 😀",
        "x" * 30_000,
        "",
        None,
    ),
]
text_lists = st.lists(
    st.none() | st.text(alphabet='a ,"\\\r\n\té#', max_size=6), max_size=40
)


def make_rows(values):
    return [(value, index, value) for index, value in enumerate(values)]


def replace_empty_with_null(records):
    return [tuple(None if value == "" else value for value in row) for row in records]


def write_csv(path, records, encoding="utf-8", **dialect):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(records)
    return str(path)


@pytest.fixture(params=["128m", "1k"], ids=["whole files", "split files"])
def split_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.usefixtures("split_size")
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_externally_written_csv_loads_unchanged(
    spark, tmp_path, ending, quoting, encoding
):
    records = [SCHEMA.names, *make_rows(EDGE_CASE_STRINGS)]
    path = write_csv(
        tmp_path / "t.csv", records, encoding, lineterminator=ending, quoting=quoting
    )
    assert rows(
        read_export(spark, path, SCHEMA).orderBy("n")
    ) == replace_empty_with_null(make_rows(EDGE_CASE_STRINGS))


@given(values=text_lists)
@example(values=EDGE_CASE_STRINGS)
@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
def test_export_round_trips(spark, tmp_path_factory, values):
    path = str(tmp_path_factory.mktemp("export") / "t.csv")
    write_export(spark.createDataFrame(make_rows(values), SCHEMA), path)
    for partition_bytes in ("128m", str(2 + len(repr(values)) // 20)):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": partition_bytes}):
            loaded_df = read_export(spark, path, SCHEMA)
            assert rows(loaded_df.orderBy("n")) == replace_empty_with_null(
                make_rows(values)
            )


@pytest.mark.parametrize("prose", ["first\nslow, wet, torn\nlast", "first\nsizes,2,3"])
def test_commas_in_multiline_field_do_not_shuffle_whole_file(
    spark, tmp_path, monkeypatch, prose
):
    materialized_counts = []

    def materialize_spy(lines_df):
        materialized_counts.append(lines_df.count())
        return materialize(lines_df)

    monkeypatch.setattr(csv_exports, "materialize", materialize_spy)
    records = [("a", index, prose if index == 250 else "b") for index in range(500)]
    path = write_csv(tmp_path / "t.csv", [SCHEMA.names, *records])
    assert rows(read_export(spark, path, SCHEMA).orderBy("n")) == records
    assert sum(materialized_counts) < 10


def test_compressed_export_round_trips(spark, tmp_path):
    path = tmp_path / "t.csv"
    write_export(
        spark.createDataFrame(make_rows(EDGE_CASE_STRINGS), SCHEMA), str(path), "gzip"
    )
    assert {file.suffix for file in path.glob("part-*")} == {".gz"}
    assert rows(
        read_export(spark, str(path), SCHEMA).orderBy("n")
    ) == replace_empty_with_null(make_rows(EDGE_CASE_STRINGS))


def test_columns_are_matched_by_the_header(spark, tmp_path):
    path = write_csv(
        tmp_path / "t.csv", [["b", "extra", "n", "a"], ["B", "more", "00123", "A"]]
    )
    loaded_df = read_export(spark, path, SCHEMA)
    assert (loaded_df.columns, rows(loaded_df)) == (
        ["a", "n", "b", "extra"],
        [("A", 123, "B", "more")],
    )


def test_malformed_export_fails_instead_of_loading_nulls(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks"):
        read_export(spark, write_csv(tmp_path / "short.csv", [["a", "b"]]), SCHEMA)
    path = write_csv(tmp_path / "text.csv", [SCHEMA.names, ["a", "not a number", "b"]])
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_export(spark, path, SCHEMA).collect()


@pytest.mark.parametrize(
    "text", ['a, "b"', 'a\n"b"\n\nc', "a\rb", "long\r\n" * 400], ids=len
)
def test_large_file_is_split_across_partitions(spark, tmp_path, text):
    records = make_rows([text] * 300)
    path = write_csv(tmp_path / "t.csv", [SCHEMA.names, *records])
    partition_bytes = str(Path(path).stat().st_size // 20)
    conf = {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        loaded_df = read_export(spark, path, SCHEMA)
        assert loaded_df.select(F.spark_partition_id()).distinct().count() > 4
        assert rows(loaded_df.orderBy("n")) == records


@pytest.mark.usefixtures("split_size")
@pytest.mark.parametrize(
    ("second_file", "error", "complaint"),
    [
        ([["b", "n", "a"], ["x", 1, "y"]], ValueError, "2.csv has a different header"),
        ([SCHEMA.names, ["x", 1]], (Py4JJavaError, PySparkException), "MALFORMED"),
    ],
)
def test_one_bad_file_fails_the_whole_export(
    spark, tmp_path, second_file, error, complaint
):
    write_csv(tmp_path / "1.csv", [SCHEMA.names, *make_rows(["a\nb"] * 2_000)])
    write_csv(tmp_path / "2.csv", second_file)
    with pytest.raises(error, match=complaint):
        read_export(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.usefixtures("split_size")
def test_unescaped_quotes_and_mixed_line_endings_load_at_any_split_size(
    spark, tmp_path
):
    raw_to_parsed = {
        'tv 32" led': 'tv 32" led',
        '"two\nlines"': "two\nlines",
        "x": "x",
        '","': ",",
    }
    fields = list(raw_to_parsed) * 300
    body = "".join(
        f"{a},{n},{a}" + ("\r\n", "\n", "\r\n")[n % 3] for n, a in enumerate(fields)
    )
    (tmp_path / "t.csv").write_bytes(f"a,n,b\n{body}".encode())
    loaded_df = read_export(spark, str(tmp_path / "t.csv"), SCHEMA)
    assert rows(loaded_df.orderBy("n")) == make_rows(
        [raw_to_parsed[field] for field in fields]
    )


@pytest.mark.usefixtures("split_size")
def test_lines_inside_quoted_fields_are_not_parsed_as_records(spark, tmp_path):
    records = make_rows(["plain", "see\nx,1,y\na,n,b\nabove", "x,2,y\n" * 500] * 3)
    path = write_csv(tmp_path / "t.csv", [SCHEMA.names, *records])
    assert rows(read_export(spark, path, SCHEMA).orderBy("n")) == records


@pytest.mark.usefixtures("split_size")
def test_unclosed_quote_is_reported_at_any_split_size(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,n,b\nx,0,"open\n' + "x,1,y\n" * 2_000)
    with pytest.raises(ValueError, match="t.csv has a quoted field that is not closed"):
        read_export(spark, str(tmp_path / "t.csv"), SCHEMA)


def test_only_multiline_records_are_materialized(spark, tmp_path):
    path = write_csv(
        tmp_path / "t.csv", [SCHEMA.names, *make_rows(["a,b"] * 500 + ["a\nb"])]
    )
    scratch_files = [
        name
        for name in read_export(spark, path, SCHEMA).inputFiles()
        if "parquet" in name
    ]
    expected_row_count = 6  # One header, three record fragments and two markers.
    assert spark.read.parquet(*scratch_files).count() == expected_row_count


def test_finds_exports_by_table_name_or_custom_pattern(spark, tmp_path):
    for name in (
        "raw_orders.csv",
        "returned_orders_dataset.csv",
        "notes.csv",
        "raw_products.txt",
    ):
        (tmp_path / name).touch()
    assert list(find_exports(spark, str(tmp_path))) == ["raw_orders"]
    assert list(find_exports(spark, str(tmp_path), {"raw_products": ["notes"]})) == [
        "raw_products"
    ]
    with pytest.raises(ValueError, match="Two exports"):
        find_exports(spark, str(tmp_path), {"raw_orders": ["*_orders*"]})
