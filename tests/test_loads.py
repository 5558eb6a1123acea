"""Tests that load and housekeeping jobs are idempotent."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.builders import (
    NOON,
    RECORDS_SCHEMA,
    make_payment,
    make_recharge,
    records,
    collect_sorted_rows,
    table,
)
from tillstream.jobs.archive import RechargeArchive
from tillstream.jobs.housekeeping import HourlyDeltas, MessageCounters
from tillstream.jobs.merges import DailyPayments, RequestStatus
from tillstream.operators.decode import check_recharges
from tillstream.sinks.quarantine import screened


def load_twice(spark, target, *loads: list) -> None:
    for load_id, payloads in [*enumerate(loads)] * 2:
        target.load(records(spark, payloads, first_seq=100 * load_id), load_id)


def test_archive_partitions_late_records_by_request_day(spark, tmp_path):
    archive = RechargeArchive(spark, str(tmp_path))
    load_twice(
        spark,
        archive,
        [make_recharge(), "junk"],
        [make_recharge(fee="5"), make_recharge(request="202403060000")],
    )
    assert collect_sorted_rows(archive.manifest(load_id=1)) == [
        (date(2024, 3, 5), 2, 1, 2, 15, 0, 100),
        (date(2024, 3, 6), 1, 1, 1, 10, 101, 101),
    ]
    assert collect_sorted_rows(archive.quarantine.read(), "reason", "payload") == [
        ("bad_json", "junk")
    ]
    assert len(list(tmp_path.glob("messages/*/request_day=2024-03-05"))) == 2


def test_load_is_decoded_and_counted_in_one_stage(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "screening")
    try:
        with screened(
            check_recharges(records(spark, [make_recharge(), None])), "recharge"
        ) as batch:
            assert batch.valid is not None and batch.rejected is not None
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("screening")
    ] == [1]


@pytest.mark.parametrize("shuffled", [False, True])
def test_archive_preserves_duplicate_rows_and_skips_empty_writes(
    spark, tmp_path, shuffled
):
    archive = RechargeArchive(spark, str(tmp_path))
    loads = [
        [(0, 0, None, None)] * 2,
        [(1, None, None, make_recharge("9999", fee=None))] * 2,
        [],
    ]
    for load_id, rows in enumerate(loads):
        records_df = spark.createDataFrame(table(RECORDS_SCHEMA, rows))
        archive.load(
            records_df.repartition(2, "seq") if shuffled else records_df, load_id
        )
    assert collect_sorted_rows(archive.manifest(load_id=1)) == [
        (date(2024, 3, 5), 2, 2, 2, 0, 1, 1)
    ]
    assert (
        collect_sorted_rows(archive.quarantine.read(), "seq", "reason")
        == [(0, "bad_json")] * 2
    )
    assert sorted(
        batch_dir.parent.name for batch_dir in tmp_path.glob("*/batches=*")
    ) == ["messages", "quarantine"]


def test_older_notification_does_not_overwrite_newer_one(spark, tmp_path):
    status = RequestStatus(spark, str(tmp_path))
    load_twice(
        spark,
        status,
        [make_recharge("0000", receiveNotifyTime="20240305120009")],
        [
            make_recharge("9999", receiveNotifyTime="20240305120001"),
            make_recharge("5500", receiveNotifyTime="x"),
        ],
    )
    assert collect_sorted_rows(
        status.read(), "seq", "result_code", "notifications"
    ) == [(0, "0000", 3)]


def test_restatement_writes_only_affected_days(spark, tmp_path):
    daily_payments = DailyPayments(spark, str(tmp_path))
    initial_load = [
        make_payment(1, date="2024-03-01"),
        make_payment(2, date="2024-03-02"),
    ]
    load_twice(
        spark,
        daily_payments,
        initial_load,
        [make_payment(0, date="2024-03-02"), make_payment(3, date="2024-03-03")],
    )
    assert collect_sorted_rows(daily_payments.restatement()) == [
        ("2024-03-01", 1, 1, 0, "unchanged"),
        ("2024-03-02", 2, 2, 1, "update"),
        ("2024-03-03", None, 3, 1, "insert"),
    ]
    assert daily_payments.table.changed_by(1).count() == 2


def test_compaction_preserves_totals_and_recent_batches(spark, tmp_path):
    rows = [(day, 0, NOON + timedelta(days=day), make_recharge()) for day in range(5)]
    records_df = spark.createDataFrame(table(RECORDS_SCHEMA, rows))
    deltas = HourlyDeltas(spark, str(tmp_path))
    deltas.load(records_df.filter("seq < 2"))
    for _ in range(2):
        deltas.load(records_df)
        deltas.compact(through=date(2024, 3, 7))
        assert collect_sorted_rows(
            deltas.read(), "batch_day", "orders", "fee", "merged_rows"
        ) == [
            (date(2024, 3, 7), 3, 30, 3),
            (date(2024, 3, 8), 1, 10, 1),
            (date(2024, 3, 9), 1, 10, 1),
        ]


def test_retention_rolls_up_late_minute_counts_into_existing_buckets(spark, tmp_path):
    counters = MessageCounters(spark, str(tmp_path))
    minutes = [
        "202403010001",
        "202403012359",
        "202403020000",
        "202403020059",
        "202403030000",
    ]
    for load_id in (0, 1):
        counters.load(
            records(spark, [make_recharge(request=minute) for minute in minutes]),
            load_id,
        )
        counters.apply_retention(datetime(2024, 3, 2), datetime(2024, 3, 3))
    assert collect_sorted_rows(counters.table.read().drop("batch_id")) == [
        ("day", datetime(2024, 3, 1, tzinfo=UTC), 4),
        ("hour", datetime(2024, 3, 2, tzinfo=UTC), 4),
        ("minute", datetime(2024, 3, 3, tzinfo=UTC), 2),
    ]


def test_later_load_completes_partially_loaded_day(spark, tmp_path):
    records_df = spark.createDataFrame(
        table(
            RECORDS_SCHEMA,
            [(n, 0, NOON + timedelta(hours=3 * n), make_recharge()) for n in (0, 1)],
        )
    )
    deltas = HourlyDeltas(spark, str(tmp_path))
    for batch_df in (records_df.filter("seq = 0"), records_df, records_df):
        deltas.load(batch_df)
    assert collect_sorted_rows(deltas.read()) == [(NOON.date(), NOON, 2, 20, 1)]
    deltas.compact(through=NOON.date())
    assert collect_sorted_rows(deltas.read()) == [(NOON.date(), NOON, 2, 20, 1)]


@pytest.mark.parametrize(
    "table_type", [RechargeArchive, RequestStatus, DailyPayments, MessageCounters]
)
def test_rejects_new_load_with_lower_load_id(spark, tmp_path, table_type):
    records_df = records(spark, [make_recharge(), make_payment()])
    table_type(spark, str(tmp_path)).load(records_df, 5)
    with pytest.raises(ValueError, match="never applied"):
        table_type(spark, str(tmp_path)).load(records_df, 3)
