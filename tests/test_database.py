"""Tests for JDBC publishing against an embedded, in-process database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from parcelscope.queries import jobs
from parcelscope.sources.database import Database
from tests.support import assert_matches_sql, collect_single_row, rows, settings


@pytest.fixture
def database(spark):
    return Database.from_settings(spark, or_embedded=True)


def get_table_names(database):
    statement = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    return {name.lower() for (name,) in rows(database.query(statement))}


def test_star_schema_round_trips_and_replaces_previous_load(
    spark, tiny_dir, market, database
):
    market.order("from_an_earlier_load")
    for folder in (market.save().folder, tiny_dir):
        load_report = jobs.publish_star_to_database(spark, folder).collect()
        assert len(load_report) == 6
        assert all(
            row.identical and row.rows_sent == row.rows_read for row in load_report
        )
    assert_matches_sql(database["fact_orders"], tiny_dir, "fact_orders")
    assert_matches_sql(database["dim_cliente"], tiny_dir, "dim_customer")
    assert_matches_sql(database["dim_date"], tiny_dir, "dim_date")


def test_failed_load_preserves_existing_tables_and_drops_staging_tables(
    spark, database
):
    database.replace_tables(
        {"first_table": spark.range(1), "second_table": spark.range(1)}
    )
    tables_before = get_table_names(database)
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("long").alias("id")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="stopped"):
        database.replace_tables(
            {"first_table": spark.range(5, 9), "second_table": failing_df}
        )
    assert collect_single_row(database["first_table"]) == (0,)
    assert get_table_names(database) == tables_before


def test_duplicate_inserts_trigger_reload(spark, database, monkeypatch):
    original_save = DataFrameWriter.save

    def duplicate_first_save(writer, mode):
        monkeypatch.undo()
        original_save(writer, mode=mode)
        original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", duplicate_first_save)
    database.replace_tables({"retried": spark.range(3)})
    assert sorted(rows(database["retried"])) == [(0,), (1,), (2,)]


def test_custom_options_override_defaults(spark, database):
    tuned_db = Database(spark, database.url, {"fetchsize": "5", "numPartitions": "2"})
    tuned_db.replace_tables({"tuned": spark.range(20)})
    assert (tuned_db["tuned"].count(), tuned_db["tuned"].rdd.getNumPartitions()) == (
        20,
        2,
    )


def test_database_is_configured_from_session_settings(spark):
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(spark)
    # The URL and password are dummy test values.
    jdbc_conf = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "password": "not-a-real-password",
    }
    with settings(
        spark, {f"spark.parcelscope.jdbc.{k}": value for k, value in jdbc_conf.items()}
    ):
        database = Database.from_settings(spark)
    assert {"url": database.url, **database.options} == jdbc_conf
    assert jdbc_conf["password"] not in repr(database)
