"""Tests for resuming from a previous consumer's store snapshot and offsets."""

import pytest

from tests.builders import (
    POSITIONS_SCHEMA,
    SNAPSHOT_SCHEMA,
    TopicFixture,
    make_lines_df,
    make_order,
    make_payment,
    collect_sorted_rows,
    table,
)
from tests.test_query_plans import get_executed_plan
from tillstream.operators.decode import FEEDS, decode_orders, decode_payments
from tillstream.operators.ip_ranges import load_rules
from tillstream.operators.positions import filter_unconsumed
from tillstream.sources.data_folder import DataFolder
from tillstream.streaming.drill import crash_and_recover
from tillstream.streaming.job import RunOptions
from tillstream.streaming.payment_totals import (
    PaymentTotals,
    PublishedMonthlyRecurrence,
)
from tillstream.streaming.store_takeover import StoreMigration


@pytest.fixture
def options(tmp_path):
    return RunOptions(f"{tmp_path}/progress")


def test_offset_filter_is_pushed_down_to_scan(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    data = DataFolder(session, awkward_dir)
    plan = get_executed_plan(
        filter_unconsumed(data.feeds(), data.start_positions())["recharge"]
    )
    assert "GreaterThanOrEqual(seq,3000)" in plan.partition("PushedFilters")[2]


def test_snapshot_values_are_counted_once_across_restarts_and_crashes(
    spark, tmp_path, options
):
    feeds = {feed: TopicFixture(spark, tmp_path / feed) for feed in FEEDS}
    entries = [("exam:fee", "allFee", value) for value in ("600", "4e2", "NaN")] + [
        ("other", "x", "1")
    ]
    snapshot = spark.createDataFrame(table(SNAPSHOT_SCHEMA, entries))
    positions = spark.createDataFrame(table(POSITIONS_SCHEMA, [("order", 0, 1)]))
    for batch in ([make_order(99), make_order(5)], [make_order(2), "junk"]):
        feeds["order"].send(*batch)
        job = StoreMigration(
            spark, f"{tmp_path}/output", load_rules(make_lines_df(spark, []))
        )
        job.open(snapshot, positions)
        crash_and_recover(
            job,
            job.new_records({name: feed.stream() for name, feed in feeds.items()}),
            options,
        )
    expected = [
        ("exam:fee", "allFee", 1007),
        ("exam:kindFee", "books", 7),
        ("exam:prov", "", 7),
    ]
    assert collect_sorted_rows(job.result().filter("value != 0")) == expected
    assert collect_sorted_rows(job.positions.current(), "topic", "next_seq") == [
        ("order", 4)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "feed", "reason") == [
        ("order", "too_few_fields"),
        ("store", "bad_amount"),
    ]


def test_payment_totals_copy_unchanged_snapshot_keys_to_new_store(
    spark, tmp_path, options
):
    feed = TopicFixture(spark, tmp_path / "topic")
    entries = [
        ("work:DayPayment", "2024-02-01", "30"),
        ("work:DayPayment", "2024-03-05", "100"),
    ]
    entries += [("work:7:2024-02", "money", "15"), ("work:7:2024-02", "cnt", "2")]
    for amount in (4, 6):
        feed.send(make_payment(amount, "7"))
        job = PaymentTotals(spark, f"{tmp_path}/output")
        job.open(spark.createDataFrame(table(SNAPSHOT_SCHEMA, entries)))
        job.run(feed.stream(), options)
    job.open(spark.createDataFrame(table(SNAPSHOT_SCHEMA, entries)))
    assert collect_sorted_rows(job.result()) == [
        ("work:7:2024-02", "cnt", 2),
        ("work:7:2024-02", "money", 15),
        ("work:7:2024-03", "cnt", 2),
        ("work:7:2024-03", "money", 5),
        ("work:DayPayment", "2024-02-01", 30),
        ("work:DayPayment", "2024-03-05", 110),
    ]


def test_payment_totals_ignore_snapshot_after_first_batch(spark, tmp_path, options):
    feed = TopicFixture(spark, tmp_path / "topic")
    job = PaymentTotals(spark, f"{tmp_path}/output")
    feed.send(make_payment(4))
    job.run(feed.stream(), options)
    restarted_job = PaymentTotals(spark, f"{tmp_path}/output")
    restarted_job.open(job.store.read())
    feed.send(make_payment(6))
    restarted_job.run(feed.stream(), options)
    assert collect_sorted_rows(restarted_job.result(), "field", "value") == [
        ("2024-03-05", 10),
        ("cnt", 2),
        ("money", 5),
    ]


def test_published_monthly_recurrence_resumes_from_store_snapshot(
    spark, tmp_path, options
):
    feed = TopicFixture(spark, tmp_path / "topic")
    entries = [
        ("work:null:2024-03", "money", "10"),
        ("work:null:2024-03", "cnt", "1"),
        ("work:7:2024-03", "cnt", "4"),
    ]
    for batch in (
        [make_payment(20, None), make_payment(3, "7")],
        [make_payment(30, "null")],
    ):
        feed.send(*batch)
        job = PublishedMonthlyRecurrence(spark, f"{tmp_path}/output")
        job.open(spark.createDataFrame(table(SNAPSHOT_SCHEMA, entries)))
        crash_and_recover(job, feed.stream(), options)
    assert [value for *_, value in collect_sorted_rows(job.result())] == [1, 3, 3, 15]
    assert collect_sorted_rows(job.quarantine.read(), "reason") == [("no_money",)]
