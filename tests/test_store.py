import pytest

from parcelscope.queries import analysis
from parcelscope.sources import files
from parcelscope.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
)
from parcelscope.sources.store import DELETED_COLUMN, TableStore
from tests.support import (
    get_physical_plan,
    rows,
    count_parquet_rows,
    find_unfiltered_shuffled_scans,
)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, tmp_path / "a store")


def create_range_df(spark, start, end):
    return spark.range(start, end).selectExpr("int(id % 3) AS part", "id")


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_writes_become_visible_atomically_on_publish(spark, reopen):
    store = reopen()
    store.write("a", create_range_df(spark, 0, 2))
    store.publish()
    store.write("a", create_range_df(spark, 5, 6))
    store.write("b", create_range_df(spark, 7, 8))
    snapshot = reopen()
    assert (
        list(snapshot),
        collect_sorted_ids(snapshot["a"]),
        collect_sorted_ids(store["a"]),
    ) == (["a"], [0, 1], [5])
    store.publish()
    assert (
        collect_sorted_ids(reopen()["a"]),
        collect_sorted_ids(reopen()["b"]),
        collect_sorted_ids(snapshot["a"]),
    ) == ([5], [7], [0, 1])


def patch(store, *changes):
    changes_df = store.spark.createDataFrame(
        list(changes), f"part int, id long, {DELETED_COLUMN} boolean"
    )
    store.patch("t", "id", changes_df)


@pytest.mark.parametrize(
    "layout", [{"partition_by": ["part"]}, {"bucket_by": "id"}], ids=str
)
def test_latest_patch_takes_precedence_before_and_after_compaction(
    spark, reopen, monkeypatch, layout
):
    store = reopen()
    store.write("t", create_range_df(spark, 0, 4), **layout)
    base_files = store["t"].inputFiles()
    patch(store, (None, 0, True), (7, 1, False), (None, 2, True), (7, 9, False))
    patch(store, (8, 0, False), (8, 1, False), (None, 9, True))
    store.compact_if_due("t")
    store.publish()
    reopened_store = reopen()
    expected = [(0, 3), (8, 0), (8, 1)]
    assert sorted(rows(reopened_store["t"])) == expected
    assert sorted(rows(spark.sql(reopened_store.select_statement("t")))) == expected
    assert set(base_files) < set(reopened_store["t"].inputFiles())

    monkeypatch.setattr("parcelscope.sources.store.LEAST_BYTES_TO_COMPACT", 0)
    reopened_store.compact_if_due("t")
    assert sorted(rows(reopened_store["t"])) == expected
    assert count_parquet_rows(reopened_store["t"].inputFiles()) == 3


def test_lookup_prunes_buckets_for_few_keys_and_avoids_table_shuffle_for_many(
    spark, reopen
):
    store = reopen()
    store.write("t", create_range_df(spark, 0, 50), bucket_by="id")
    store.append("t", create_range_df(spark, 50, 100))
    patch(store, (7, 60, False), (None, 61, True))
    few_keys_df, many_keys_df = (
        store.lookup("t", spark.range(60, end)) for end in (61, 200)
    )
    assert rows(few_keys_df) == [(7, 60)] and collect_sorted_ids(many_keys_df) == [
        60,
        *range(62, 100),
    ]
    assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(few_keys_df)
    assert find_unfiltered_shuffled_scans(many_keys_df) == []


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_empty_table_preserves_schema(spark, reopen, partition_by):
    store = reopen()
    store.write("t", create_range_df(spark, 0, 0), partition_by)
    for df in (store["t"], spark.sql(store.select_statement("t"))):
        assert (df.dtypes, df.count()) == ([("part", "int"), ("id", "bigint")], 0)


def test_rejects_conflicting_publish_from_concurrent_writer(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.write("t", create_range_df(spark, 0, 1))
    second_writer.write("t", create_range_df(spark, 1, 2))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert collect_sorted_ids(reopen()["t"]) == [0]


def test_unused_folders_include_expired_releases_but_not_in_progress_loads(
    spark, reopen
):
    store, folders = reopen(), []
    for i in range(3):
        store.write("t", create_range_df(spark, i, i + 1))
        store.publish()
        folders.append(store["t"].inputFiles()[0].split("/")[-2])
    store.write("t", create_range_df(spark, 8, 9))
    assert [
        path.split("/")[-1] for path in reopen().unused_folders(keep_releases=2)
    ] == folders[:1]


def test_unused_folders_include_abandoned_loads_but_not_patches(spark, reopen):
    store = reopen()
    store.write("t", create_range_df(spark, 0, 2), ["part"])
    store.publish()
    abandoned_store = reopen()
    abandoned_store.write("t", create_range_df(spark, 0, 3), ["part"])
    patch(store, (1, 0, False))
    store.publish()
    unused_folders = [
        path.split("/")[-1] for path in reopen().unused_folders(keep_releases=1)
    ]
    assert unused_folders == [abandoned_store["t"].inputFiles()[0].split("/")[-3]]


def test_rejects_store_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="must not contain"):
        TableStore(spark, tmp_path / "run[1]")


def test_missing_table_error_includes_table_name(reopen):
    with pytest.raises(LookupError, match="No table orders"):
        reopen()["orders"]


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_file = materialize(spark.range(2)).inputFiles()[0]
        assert files.glob_paths(spark, scoped_file)
    after_df = materialize(spark.range(3))
    assert (
        before_df.count(),
        files.glob_paths(spark, scoped_file),
        after_df.count(),
    ) == (1, [], 3)


@pytest.mark.parametrize(
    "query", [analysis.hypothesis_summary, analysis.risk_model_quality]
)
def test_scratch_scope_deletes_folders_created_by_other_threads(
    spark, tiny_dir, monkeypatch, query
):
    create_calls = []
    original_create = files.create_temporary_folder
    monkeypatch.setattr(
        files,
        "create_temporary_folder",
        lambda *args: create_calls.append(args) or original_create(*args),
    )
    with scratch_scope():
        query(spark, tiny_dir).collect()
    assert len(create_calls) > 1 and not any(
        files.glob_paths(*args) for args in create_calls
    )


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.materialize(spark.range(2))
    first_checkpoint_file = first_df.inputFiles()[0]
    assert collect_sorted_ids(
        checkpointer.materialize(first_df.selectExpr("id + 1 AS id"))
    ) == [1, 2]
    assert files.glob_paths(spark, first_checkpoint_file) == []


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        checkpoint_dir.removeprefix("file:") in path for path in written_files
    )
