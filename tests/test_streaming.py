"""After every wave of new files, and after any stop, a stream's table equals the batch result."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from parcelscope.queries import jobs
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.store import TableStore
from parcelscope.streaming import delay, revenue, reviews, satisfaction
from tests.marketplace import make_order_timestamps
from tests.support import (
    assert_matches_sql,
    rows,
    count_parquet_rows,
    find_unfiltered_shuffled_scans,
)

STREAMING_JOBS = [
    jobs.stream_latest_review,
    jobs.stream_monthly_delay,
    jobs.stream_satisfaction_by_delivery,
    jobs.stream_revenue_at_risk,
]


def first_wave(market):
    market.order("rescored", "2018-01-05", late=2, paid=10.0)
    market.review("rescored", 5, "2018-02-01 00:00:00", review_id="first")
    market.order("unpaid", "2018-01-06", late=1)
    market.order("alone_in_its_quarter", "2017-05-01", score=4, paid=7.0, state=None)
    market.review("reviewed_early", 2)
    market.add("raw_customers", "c-early", "person", None, None, "RJ")
    market.update("unpaid", 2, "2018-01-06", late=3)


def second_wave(market):
    market.order("reviewed_early", "2017-02-01", customer_id="c-early")
    market.update("reviewed_early", 1, "2017-02-01", customer_id="c-early")
    market.review("rescored", 1, "2018-03-01 00:00:00")
    market.review("alone_in_its_quarter", None, "2018-09-01 00:00:00")
    market.update("rescored", 1, "2018-07-01")
    market.update("alone_in_its_quarter", 1, "2017-05-01", order_status="canceled")


def stale_wave(market):
    market.review("rescored", 5, "2018-02-01 00:00:00", review_id="first")
    market.update("unpaid", 1, order_status="canceled")
    market.update("rescored", 1, "2018-07-01")


@pytest.fixture
def catch_up(spark, market, tmp_path):
    def run(stream):
        result = stream(spark, market.save().folder, tmp_path / "tables")
        assert_matches_sql(result, market.folder, stream.__name__)
        return result

    return run


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_late_repeated_and_replacing_rows(market, catch_up, stream):
    for wave in (first_wave, second_wave, stale_wave):
        wave(market)
        catch_up(stream)
    catch_up(stream)


@pytest.mark.parametrize("stream", STREAMING_JOBS)
@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_a_stop_inside_a_batch(market, catch_up, monkeypatch, stream, published):
    publish = TableStore.publish

    def stop(store):
        if published:
            publish(store)
        raise InterruptedError

    first_wave(market)
    catch_up(stream)
    second_wave(market)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", stop)
        catch_up(stream)
    catch_up(stream)


def test_withdrawn_revenue_is_unknown_again_and_empty_quarters_vanish(market, catch_up):
    first_wave(market)
    catch_up(jobs.stream_revenue_at_risk)
    second_wave(market)
    assert sorted(rows(catch_up(jobs.stream_revenue_at_risk))) == [
        ("2017-T1", 1, 0, None, None),
        ("2018-T1", 1, 1, None, None),
        ("2018-T3", 1, 0, 10, None),
    ]


def test_a_ledger_grows_by_its_changes_until_it_is_compacted(
    spark, market, catch_up, tmp_path, monkeypatch
):
    def entries():
        catch_up(jobs.stream_revenue_at_risk)
        return count_parquet_rows(
            TableStore(spark, tmp_path / "tables")[revenue.LEDGER_TABLE].inputFiles()
        )

    monkeypatch.setattr("parcelscope.sources.store.MAX_LOADS", 3)
    first_wave(market)
    assert entries() == 3 + 1
    second_wave(market)
    assert entries() == 3 + 1 + 3
    stale_wave(market)
    assert entries() == 3 + 1 + 3
    market.update("rescored", 2, late=4)
    assert entries() == 4


def test_a_failed_batch_is_replayed_in_full_on_the_same_store(
    spark, market, tmp_path, monkeypatch
):
    store = TableStore(spark, tmp_path / "tables")

    def run():
        raw = market.save()
        updates = raw.stream("raw_order_updates")
        revenue.track_revenue_at_risk(store, updates, raw).awaitTermination()

    def stop_between_ledger_and_figures(*_):
        raise InterruptedError

    first_wave(market)
    run()
    second_wave(market)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "write", stop_between_ledger_and_figures)
        run()
    run()
    assert_matches_sql(
        revenue.revenue_at_risk(store), market.folder, "stream_revenue_at_risk"
    )


def test_running_streams_share_a_store_and_see_new_customers(spark, market, tmp_path):
    first_wave(market)
    raw = market.save()
    store = TableStore(spark, tmp_path / "tables")
    orders = raw.stream("raw_orders")
    scores = raw.stream("raw_order_reviews")
    running = [
        satisfaction.track_satisfaction(store, orders, scores, raw, "1 second"),
        reviews.track_latest_review(store, scores, "1 second"),
    ]
    for query in running:
        query.processAllAvailable()
    market.add("raw_customers", "newcomer", "newcomer")
    market.save()
    market.order("new", "2018-08-01", score=3, customer_id="newcomer")
    market.save()
    for query in running:
        query.processAllAvailable()
        query.stop()

    published = TableStore(spark, tmp_path / "tables")
    figures = satisfaction.satisfaction_by_delivery(published)
    assert_matches_sql(figures, market.folder, "stream_satisfaction_by_delivery")
    assert_matches_sql(
        reviews.read_latest_reviews(published), market.folder, "stream_latest_review"
    )


def test_a_backlog_gives_the_same_table_in_several_batches(spark, tiny_dir, tmp_path):
    backlog = RawFolder(spark, tiny_dir)["raw_order_reviews"].repartition(3)
    backlog.write.parquet(str(tmp_path / "raw_order_reviews.parquet"))
    stream = RawFolder(spark, tmp_path).stream(
        "raw_order_reviews", maxFilesPerTrigger=1
    )
    query = reviews.track_latest_review(
        TableStore(spark, tmp_path / "tables"), stream, "1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    stored = reviews.read_latest_reviews(TableStore(spark, tmp_path / "tables"))
    assert_matches_sql(stored, tiny_dir, "stream_latest_review")


def test_a_backlog_is_cut_into_bounded_batches_by_default(
    spark, market, tmp_path, monkeypatch
):
    monkeypatch.setattr("parcelscope.sources.raw.BATCH_BYTES_PER_PARTITION", 1)
    for wave in (first_wave, second_wave):
        wave(market)
        raw = market.save()
    store = TableStore(spark, tmp_path / "tables")
    query = delay.track_monthly_delay(store, raw.stream("raw_orders"), raw)
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
    assert_matches_sql(
        delay.read_monthly_delay(store), market.folder, "stream_monthly_delay"
    )


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_a_batch_neither_shuffles_history_nor_reads_static_tables_again(
    spark, market, catch_up, monkeypatch, nothing_is_small, stream
):
    first_wave(market)
    for number in range(20):
        market.add("raw_customers", f"c-{number}", "person")
    catch_up(stream)
    for number in map(str, range(20)):
        market.add(
            "raw_orders",
            number,
            f"c-{number}",
            "delivered",
            **make_order_timestamps("2018-01-01", 1),
        )
        market.review(number, 4)
        market.update(number, 1)

    frame_class = type(spark.range(0))
    shuffled = []
    read = []
    write = frame_class.write.fget

    def recording(frame):
        shuffled.extend(find_unfiltered_shuffled_scans(frame))
        read.extend(frame.inputFiles())
        return write(frame)

    monkeypatch.setattr(frame_class, "write", property(recording))
    catch_up(stream)
    history = re.compile(
        r"/tables/(\w+_ledger|latest_review|customer_states|order_payments)/"
    )
    assert any(map(history.search, read)) and not any(map(history.search, shuffled))
    assert not [
        path for path in read if "raw_customers" in path or "raw_order_payments" in path
    ]
