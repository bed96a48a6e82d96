"""Command-line interface. Run with ``python -m parcelscope COMMAND`` or via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from parcelscope.operators.quality import fact_checks, quality_gate
from parcelscope.operators.star import FACT, Between, Filters
from parcelscope.plans import incremental, loads
from parcelscope.queries import analysis, business, jobs, pages, profiles, tables
from parcelscope.session import get_spark
from parcelscope.sources.database import Database
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.warehouse import LAYERS, Warehouse

log = logging.getLogger(__name__)

# Errors that need no traceback: a failed check, a missing table, path or setting, or a bad value.
EXPECTED_ERRORS = (AnalysisException, LookupError, OSError, RuntimeError, ValueError)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (tables, business, pages, profiles, analysis, jobs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def rebuild(warehouse: Warehouse, csv_folder: str) -> None:
    """Run a full load from a folder of CSV exports; fail if the fact table fails a check."""
    loads.rebuild(warehouse, csv_folder)


def ingest(warehouse: Warehouse, csv_folder: str) -> None:
    """Load a folder of CSV exports into the raw layer."""
    loads.load_raw(warehouse, csv_folder)


def staging(warehouse: Warehouse) -> None:
    """Rebuild the staging layer from the raw layer."""
    loads.load_staging(warehouse, warehouse.layer("raw"))


def analytics(warehouse: Warehouse) -> None:
    """Rebuild the fact table, date dimension and both marts; fail if a fact table check fails."""
    loads.load_analytics(warehouse, warehouse.layer("raw"), warehouse.layer("staging"))


def dimensions(warehouse: Warehouse) -> None:
    """Rebuild the geography, category, payment and customer dimensions from the fact table."""
    loads.load_dimensions(warehouse)


def dashboard(warehouse: Warehouse) -> None:
    """Refresh the dashboard model from the stored star schema."""
    loads.load_dashboard_model(warehouse)


def publish(warehouse: Warehouse) -> None:
    """Replace the star in the SQL database that spark.parcelscope.jdbc.url names."""
    loads.publish_star(warehouse, Database.from_settings(warehouse.spark))


def refresh(warehouse: Warehouse, data_dir: str, reviews_since: str) -> None:
    """Refresh the star schema with a raw folder's order updates and its reviews since a date."""
    incremental.refresh_incrementally(
        warehouse.layer("analytics"),
        RawFolder(warehouse.spark, data_dir),
        reviews_since,
    )


def check(warehouse: Warehouse) -> None:
    """Run data quality checks on the stored fact table; fail if any check fails."""
    quality_gate(warehouse.layer("analytics")[FACT], fact_checks())


def unused(warehouse: Warehouse) -> None:
    """List the folders of superseded loads, for a retention job to remove."""
    for layer in LAYERS:
        for folder in warehouse.layer(layer).unused_folders():
            print(folder)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL on the layers, such as: SELECT * FROM analytics.mart_logistics"""
    loads.register(warehouse)
    return warehouse.spark.sql(statement)


def query(
    name: str,
    data_dir: str,
    target: str | None = None,
    filters: str | None = None,
    measures: str | None = None,
    by: str | None = None,
    visual: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Run a predefined query on a warehouse or on raw tables. Jobs write their tables to --target.

    Dashboard queries take --filters such as "uf_cliente=SP,RJ;data=2018-01-01..2018-03-31".
    """
    query_params = inspect.signature(QUERIES[name]).parameters
    options = {"target": target, "visual": visual, "stored": stored}
    for option, names in {"measures": measures, "by": by}.items():
        options[option] = (
            None if names is None else list(filter(None, names.split(",")))
        )
    if filters is not None and "selections" in query_params:
        options["selections"] = {filters: _parse_filters(filters)}
    elif filters is not None:
        options["filters"] = _parse_filters(filters)
    options = {option: value for option, value in options.items() if value is not None}
    if unsupported_options := [
        option for option in options if option not in query_params
    ]:
        raise ValueError(f"{name} takes no --{unsupported_options[0]}")
    return QUERIES[name](get_spark(), data_dir, **options)


def _parse_filters(text: str) -> Filters:
    filters = {}
    for entry in filter(None, text.split(";")):
        name, has_equals, values = entry.partition("=")
        if not has_equals:
            raise ValueError(
                f"Write the filter {entry!r} as name=a,b or as name=low..high"
            )
        low, is_range, high = values.partition("..")
        filters[name.strip()] = Between(low, high) if is_range else values.split(",")
    return filters


def queries() -> None:
    """List the predefined queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32} {query_fn.__doc__}")


LOAD_COMMANDS = (
    rebuild,
    ingest,
    staging,
    analytics,
    dimensions,
    dashboard,
    publish,
    refresh,
)
READ_COMMANDS = (check, unused, sql, query, queries)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelscope")
    parser.add_argument(
        "--traceback", action="store_true", help="show where an error arose"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*LOAD_COMMANDS, *READ_COMMANDS):
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command, output=None, rows=50)
        for name, parameter in inspect.signature(command).parameters.items():
            flag = name if parameter.default is parameter.empty else f"--{name}"
            choices = QUERIES if name == "name" else None
            subparser.add_argument(flag, metavar=name.upper(), choices=choices)
        if command in (sql, query):
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=50, help="rows to show otherwise"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    arguments = vars(_parser().parse_args(argv))
    command = arguments.pop("command")
    show_traceback = arguments.pop("traceback")
    output_path = arguments.pop("output")
    num_rows = arguments.pop("rows")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("parcelscope").setLevel(logging.INFO)
    if "warehouse" in arguments:
        arguments["warehouse"] = Warehouse.at(get_spark(), arguments["warehouse"])
    try:
        result = command(**arguments)
    except EXPECTED_ERRORS as error:
        log.error("%s", error, exc_info=show_traceback)
        return 1
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(num_rows, truncate=False)
    return 0
