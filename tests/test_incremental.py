import pytest
from parcelscope.plans import incremental
from parcelscope.sources.store import TableStore
from tests.support import assert_matches_sql, collect_by_key, rows


def stop(*_):
    raise InterruptedError


@pytest.fixture
def raw(market):
    market.order("untouched", "2017-01-10", paid=1.0)
    market.order("moved", "2017-02-10", score=5)
    market.order("canceled", "2017-03-10")
    market.order("now_delivered", "2017-04-10", order_status="shipped")
    market.update("moved", 1, "2017-05-10")
    market.update("moved", 2, "2017-06-10", order_estimated_delivery_date=None)
    market.update("canceled", 1, "2017-03-10", order_status="canceled")
    market.update("now_delivered", 1, "2017-04-10")
    for revision in (1, 2, 2):
        market.update(
            "new", revision, "2017-07-10", late=revision, customer_id="c-moved"
        )
    return market.save()


@pytest.mark.parametrize(
    "revisions", [(1, 2), (2, 1, 2)], ids=["in order", "reversed, replayed"]
)
def test_merge_keeps_highest_revision_regardless_of_batch_order(
    spark, raw, tmp_path, revisions
):
    store = TableStore(spark, tmp_path / "orders")
    incremental.init_orders_table(store, raw["raw_orders"])
    for revision in revisions:
        batch_df = raw["raw_order_updates"].filter(f"revision = {revision}")
        incremental.merge_order_updates(store, batch_df)
    merged_df = incremental.read_current_orders(TableStore(spark, tmp_path / "orders"))
    assert_matches_sql(merged_df, raw.folder, "merge_order_updates")
    outcomes = collect_by_key(merged_df, "order_id", "revision", "outcome")
    assert (outcomes["untouched"], outcomes["new"]) == ((0, "kept"), (2, "inserted"))


def test_interrupted_merge_leaves_table_readable(spark, raw, tmp_path, monkeypatch):
    def open_store():
        return TableStore(spark, tmp_path / "orders")

    incremental.init_orders_table(open_store(), raw["raw_orders"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "publish", stop)
        incremental.merge_order_updates(open_store(), raw["raw_order_updates"])
    assert rows(incremental.read_current_orders(open_store()), "revision") == [(0,)] * 4

    incremental.merge_order_updates(open_store(), raw["raw_order_updates"])
    files = sorted(incremental.read_current_orders(open_store()).inputFiles())
    incremental.merge_order_updates(open_store(), raw["raw_order_updates"])
    assert sorted(incremental.read_current_orders(open_store()).inputFiles()) == files
    assert_matches_sql(
        incremental.read_current_orders(open_store()), raw.folder, "merge_order_updates"
    )


def test_batches_cover_every_update_once(raw):
    updates_df = raw["raw_order_updates"]
    assert [
        batch_df.count() for batch_df in incremental.split_by_export_time(updates_df, 3)
    ] == [4, 0, 3]
