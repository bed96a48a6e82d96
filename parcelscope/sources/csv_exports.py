"""Lossless reading and writing of the marketplace's CSV exports (RFC 4180, UTF-8, with header)."""

import csv
import logging
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from parcelscope.functions.columns import alias_columns
from parcelscope.sources import files
from parcelscope.sources.schemas import RAW_SCHEMAS
from parcelscope.sources.scratch import materialize

log = logging.getLogger(__name__)

# Accepted export file names for each table, without ".csv". Glob patterns are allowed.
EXPORT_NAMES = {name: (name,) for name in RAW_SCHEMAS}

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Larger records fail the load, since they most likely result from a missing closing quote.
MAX_RECORD_BYTES = 64 * 2**20

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal.
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!"))[^,]*+'
# Rejects stray quotes so the last line of a multiline field is never mistaken for a full record.
_REGULAR_FIELD = rf'(?:{_OPEN_FIELD}"|[^,"]*+)'
_NUMBER_FIELD = r'(?:"[-+.0-9Ee]*+"|[-+.0-9Ee]*+)'
_SPLIT_KEY_COLUMNS = ["file_path", "file_block_start"]


def find_exports(
    spark: SparkSession, folder: str, names: Mapping[str, Sequence[str]] = EXPORT_NAMES
) -> dict[str, str]:
    """Map each table to its ``<name>.csv`` file or folder, skipping unrecognized exports."""
    exports: dict[str, str] = {}
    for path in files.glob_paths(spark, f"{folder}/*.csv"):
        stem = path.rpartition("/")[2].removesuffix(".csv")
        matches = (
            table for table in names if any(fnmatchcase(stem, n) for n in names[table])
        )
        table = next(matches, None)
        if table is None:
            log.info("Skipping %s: not a known export", path)
        elif exports.setdefault(table, path) != path:
            raise ValueError(f"Two exports of {table}: {exports[table]} and {path}")
    return exports


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, matching columns by header name.

    Empty fields become null and all other text is preserved. Records may end in LF or CRLF.
    Undeclared columns are kept as strings. A missing column, malformed row, unclosed quote or
    header mismatch between files fails the load instead of producing nulls.

    Spark's CSV reader cannot split files with multiline fields, so all files are read as text
    lines in parallel, and only lines that are not complete records are shuffled.
    """
    lines = spark.read.text(path, lineSep="\n")
    first_line = lines.first()
    header_line = (
        first_line.value.rstrip("\r") if first_line else ",".join(schema.names)
    )
    header = next(csv.reader([header_line]))
    if missing := [name for name in schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing}")

    types = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )
    parsed = F.from_csv(
        _strip_trailing_cr(),
        file_schema.toDDL(),
        {"escape": CSV_OPTIONS["escape"], "mode": "FAILFAST"},
    )
    records = _assemble_records(
        lines,
        header_line,
        _is_complete_record(file_schema) & (_strip_trailing_cr() != header_line),
    )
    df = (
        records.filter(_strip_trailing_cr() != "")
        .select(parsed.alias("row"))
        .select("row.*")
    )
    return df.select(
        *schema.names, *(f"`{name}`" for name in header if name not in schema.names)
    )


def _strip_trailing_cr() -> Column:
    return F.rtrim("value", F.lit("\r"))


def _is_complete_record(file_schema: StructType) -> Column:
    """Check that a line has all fields and that its numeric fields look like numbers.

    Counting commas alone could misclassify free text inside a quoted field as a record, and a
    single false positive forces a shuffle of the whole export.
    """
    field_patterns = (
        _NUMBER_FIELD if isinstance(field.dataType, NumericType) else _REGULAR_FIELD
        for field in file_schema
    )
    return _strip_trailing_cr().rlike(rf"\A{','.join(field_patterns)}\z")


def _assemble_records(
    lines: DataFrame, header_line: str, is_record: Column
) -> DataFrame:
    """Union single-line records with reassembled multiline records, excluding headers."""
    fragments = _assign_record_numbers(_find_record_fragments(lines, is_record))
    is_unclosed = (F.min("inside") == 1) | (
        F.sum(F.octet_length("value")) > MAX_RECORD_BYTES
    )
    is_header = F.col("record") == 0
    checks = {
        "gap": F.max("after_gap"),
        "unclosed": is_unclosed,
        "other_header": F.max(
            is_header & ~_strip_trailing_cr().eqNullSafe(header_line)
        ),
    }
    record_errors = fragments.groupBy("file_path", "record").agg(*alias_columns(checks))
    failing_files = (
        F.max(F.when(F.col(check), F.col("file_path"))) for check in checks
    )
    gap_file, unclosed_quote_file, header_mismatch_file = record_errors.agg(
        *failing_files
    ).first()
    if gap_file:
        # A line inside a quoted field was misclassified as a record; treat all lines as fragments.
        return _assemble_records(lines, header_line, F.lit(False))
    if unclosed_quote_file:
        raise ValueError(f"{unclosed_quote_file} has a quoted field that is not closed")
    if header_mismatch_file:
        raise ValueError(f"{header_mismatch_file} has a different header")

    is_data = ~is_header & F.col("value").isNotNull()
    record_text = F.expr(
        "listagg(value, '\n') WITHIN GROUP (ORDER BY file_block_start, line) AS value"
    )
    reassembled = (
        fragments.filter(is_data).groupBy("file_path", "record").agg(record_text)
    )
    return lines.filter(is_record).union(reassembled.select("value"))


def _find_record_fragments(lines: DataFrame, is_record: Column) -> DataFrame:
    """Return fragment lines, plus each split's first and last complete record with a null value."""
    numbered = lines.select(
        *(f"_metadata.{name}" for name in _SPLIT_KEY_COLUMNS),
        # Retry-safe: only the order within a split is used, and that order is deterministic.
        F.monotonically_increasing_id().alias("line"),
        F.when(~is_record, F.col("value")).alias("value"),
    )
    groups = numbered.groupBy(
        *_SPLIT_KEY_COLUMNS, "value", F.when(F.col("value").isNotNull(), F.col("line"))
    )
    bounds = groups.agg(
        F.array_distinct(F.array(F.min("line"), F.max("line"))).alias("ends")
    )
    return materialize(
        bounds.select(*_SPLIT_KEY_COLUMNS, F.explode("ends").alias("line"), "value")
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's per-file ``record`` number and whether it ends ``inside`` a quoted field.

    ``after_gap`` flags a record with a missing line. Each split is first evaluated for both
    possible initial quote states; a second pass over the splits resolves the actual state.
    """

    def ends_in_quotes(prefix: str) -> Column:
        text = F.concat_ws("", F.lit(prefix), "value")
        return text.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z").cast("int")

    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("line")
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    lines = lines.withColumns(
        {"from_outside": ends_in_quotes(""), "from_inside": ends_in_quotes('"')}
    )
    lines = _accumulate_quote_states(lines, split_window)
    state_cols = ["from_outside", "from_inside"]
    splits = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        *(F.max_by(state, "line").alias(state) for state in state_cols),
        F.array(*(F.count_if(F.col(state) == 0) for state in state_cols)).alias(
            "ended"
        ),
    )
    start_state = F.lag("from_outside", 1, 0).over(file_window).cast("int")
    splits = _accumulate_quote_states(splits, file_window).withColumn(
        "start", start_state
    )
    record_count = F.col("ended")[F.col("start")]
    split_offsets = splits.select(
        *_SPLIT_KEY_COLUMNS,
        "start",
        (F.sum(record_count).over(file_window) - record_count).alias("earlier"),
    )

    in_quotes = F.array(*state_cols)[F.col("start")]
    is_continuation = F.coalesce(F.lag(in_quotes).over(split_window), "start") == 1
    has_gap = F.col("value").isNull() | (
        F.col("line") - F.lag("line").over(split_window) > 1
    )
    record_number = (
        F.col("earlier") + F.sum(1 - in_quotes).over(split_window) - (1 - in_quotes)
    )
    new_cols = {
        "inside": in_quotes,
        "record": record_number,
        "after_gap": is_continuation & has_gap,
    }
    return lines.join(split_offsets, _SPLIT_KEY_COLUMNS).withColumns(new_cols)


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-row quote state transitions into cumulative states over ``window``.

    A transition preserves, flips or resets the state, so the result depends only on the last reset
    and the parity of the flips since then.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flips = F.col("flips")
    with_flips = transitions.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(window)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    ).over(window)
    end_states = [
        (F.coalesce(last_reset, F.lit(start_state)) + flips) % 2
        for start_state in (0, 1)
    ]
    return with_flips.withColumns(
        {"from_outside": end_states[0], "from_inside": end_states[1]}
    ).drop("flips")


def write_export(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a table to a new folder of CSV files that round-trips through :func:`read_export`."""
    df.write.options(**CSV_OPTIONS, lineSep="\n", compression=compression).csv(path)
