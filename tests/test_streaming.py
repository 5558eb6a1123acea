"""Tests for streaming jobs across micro-batches, restarts and crash recovery."""

import re
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOON,
    POSITIONS_SCHEMA,
    RECORDS_SCHEMA,
    TopicFixture,
    make_lines_df,
    make_order,
    make_payment,
    make_recharge,
    collect_sorted_rows,
    make_ip_rule,
    submit,
    table,
)
from tests.test_query_plans import get_executed_plan
from tillstream.functions.times import timestamp_literal
from tillstream.operators.ip_ranges import load_rules
from tillstream.operators.provinces import load_dictionary
from tillstream.sinks.keyed_store import ParquetStore
from tillstream.sources.logs import StoredLog
from tillstream.storage import glob_paths, materialize
from tillstream.streaming import provinces, time_buckets
from tillstream.streaming.addresses import AddressSessions, AddressHeavyHitters
from tillstream.streaming.drill import crash_and_recover
from tillstream.streaming.ingest import RawIngestion, ConsumerMigration
from tillstream.streaming.job import RunOptions, start_foreach_batch
from tillstream.streaming.order_revenue import OrderRevenue
from tillstream.streaming.payment_totals import MonthlyRecurrence, PaymentTotals
from tillstream.streaming.recharge_monitor import RechargeMonitor
from tillstream.streaming.unanswered import UnansweredSubmits


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFixture(spark, tmp_path / "topic")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def options(tmp_path):
    return RunOptions(f"{tmp_path}/progress")


@pytest.fixture(scope="module")
def dictionary(spark):
    return load_dictionary(
        make_lines_df(spark, ["100 Alpha", *(f"{n} P{n:02}" for n in range(11))])
    )


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


def test_recharge_monitor_runs_bounded_number_of_spark_jobs_per_batch(
    spark, feed, output, options, dictionary
):
    for _ in range(2):
        feed.send(make_recharge(), make_recharge("9999"), "junk")
    (query,) = RechargeMonitor(spark, output, dictionary).start(feed.stream(), options)
    query.awaitTermination()
    assert (
        12
        <= len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))
        <= 24
    )


def test_batch_without_valid_records_writes_no_metrics(
    spark, feed, tmp_path, dictionary
):
    feed.send("junk", None)
    jobs = [
        RechargeMonitor(spark, f"{tmp_path}/output/recharge", dictionary),
        PaymentTotals(spark, f"{tmp_path}/output/payment"),
        OrderRevenue(
            spark, f"{tmp_path}/output/order", load_rules(make_lines_df(spark, []))
        ),
    ]
    for index, job in enumerate(jobs):
        job.run(feed.stream(), RunOptions(f"{tmp_path}/progress/{index}"))
        assert job.quarantine.read().count() == 2
    assert {folder.name for folder in tmp_path.glob("output/*/*")} == {"quarantine"}


def test_payment_totals_upsert_only_changed_keys_and_recover_from_crash(
    spark, feed, output, options
):
    class RecordingStore(ParquetStore):
        def upsert(self, entries):
            self.last_entries = collect_sorted_rows(entries)
            super().upsert(entries)

    job = PaymentTotals(spark, output, RecordingStore(spark, f"{output}/store"))
    feed.send(make_payment(10), make_payment(20), make_payment(5, "002", "2024-02-01"))
    job.run(feed.stream(), options)
    feed.send(make_payment(30), "junk")
    crash_and_recover(job, feed.stream(), options)
    assert job.store.last_entries == [
        ("work:001:2024-03", "cnt", "3"),
        ("work:001:2024-03", "money", "20.0"),
        ("work:DayPayment", "2024-03-05", "60"),
    ]
    assert (job.result().count(), job.quarantine.read().count()) == (6, 1)


def test_order_revenue_recovers_from_store_outage(spark, feed, output, options):
    class UnreachableStore:
        def upsert(self, entries):
            raise ConnectionError("store is down")

    rules = load_rules(make_lines_df(spark, [make_ip_rule(0, 2**31, "Alpha")]))
    feed.send(make_order(10), make_order(5, kind="toys"))
    with pytest.raises(StreamingQueryException, match="store is down"):
        OrderRevenue(spark, output, rules, UnreachableStore()).run(
            feed.stream(), options
        )
    feed.send(make_order(1))
    job = OrderRevenue(
        spark,
        output,
        load_rules(make_lines_df(spark, [make_ip_rule(0, 2**31, "Beta")])),
    )
    assert collect_sorted_rows(job.run_through([feed.stream()], options)) == [
        ("exam:fee", "allFee", 16),
        ("exam:kindFee", "books", 11),
        ("exam:kindFee", "toys", 5),
        ("exam:prov", "Alpha", 15),
        ("exam:prov", "Beta", 1),
    ]


def test_job_rejects_tables_written_with_different_checkpoint(
    spark, feed, output, options, tmp_path
):
    feed.send(make_recharge())
    job = time_buckets.HourlyTotals(spark, output)
    job.run(feed.stream(), options)
    with pytest.raises(ValueError, match="progress"):
        job.run(feed.stream(), RunOptions(f"{tmp_path}/other"))


def test_monthly_recurrence_recovers_state_after_crash(spark, feed, output, options):
    job = MonthlyRecurrence(spark, output)
    feed.send(make_payment(10, None), make_payment(7, "002"))
    job.run(feed.stream(), options)
    feed.send(make_payment(20, None), make_payment(30, None))
    crash_and_recover(job, feed.stream(), options)
    assert collect_sorted_rows(job.result()) == [
        ("2024-03", "002", 7.0, 1),
        ("2024-03", None, 15.0, 3),
    ]
    assert job.figures.changed_by(1).count() == 1


def test_deduplicates_messages_resent_weeks_later_and_after_crash(
    spark, feed, output, options
):
    job = time_buckets.DeduplicatedHourlyFlow(spark, output)
    feed.send(make_recharge(), make_recharge())
    job.run(feed.stream(), options)
    feed.send(make_recharge(), make_recharge() + " ", minutes=50_000)
    feed.send(make_recharge() + " ", minutes=90_000)
    crash_and_recover(job, feed.stream(), options)
    assert collect_sorted_rows(job.result()) == [(NOON, 2, 2, 20)]


def test_hourly_window_is_finalized_exactly_two_hours_after_window_end(
    spark, feed, output, options
):
    job = time_buckets.FinalizedHourlyTotals(spark, output)
    feed.send(make_recharge(fee="1"), minutes=179.999)
    feed.send(make_recharge(fee="2"), minutes=180)
    crash_and_recover(job, feed.stream(), options)
    assert collect_sorted_rows(job.final_hours(minutes_after_noon(180))) == [
        (NOON, 1, 1, 1, 2)
    ]
    assert collect_sorted_rows(job.final_hours(minutes_after_noon(179))) == []
    assert collect_sorted_rows(job.late.read(), "payload") == [
        (make_recharge(fee="2"),)
    ]


def test_alert_is_retracted_when_later_records_lower_failure_rate(
    spark, feed, output, options, dictionary
):
    job = provinces.FailureAlerts(spark, output, dictionary)
    feed.send(*[make_recharge("9999"), make_recharge()] * 3)
    alerts = job.run_through([feed.stream()], options)
    assert collect_sorted_rows(alerts) == [
        ("100", "Alpha", minutes_after_noon(start), 6, 3)
        for start in (-45, -30, -15, 0)
    ]
    feed.send(make_recharge(request="202403051215"))
    crash_and_recover(job, feed.stream(), options)
    assert collect_sorted_rows(job.result(), "window_start") == [
        (minutes_after_noon(-45),)
    ]
    feed.send(*[make_recharge(code="1")] * 5, make_recharge(request="202403051215"))
    job.run(feed.stream(), options)
    assert job.table.read().filter("removed").count() == 3


def test_leaderboard_clears_rank_when_province_leaves_top_ten(
    spark, feed, output, options, dictionary
):
    job = provinces.Leaderboard(spark, output, dictionary)
    feed.send(*(make_recharge(code=str(code)) for code in range(10)))
    job.run(feed.stream(), options)
    feed.send(make_recharge(code="10"), make_recharge("9999", code="10"))
    crash_and_recover(job, feed.stream(), options)
    assert collect_sorted_rows(job.result())[-2:] == [
        ("P09", 1, 0, 0.0, 100.0, None),
        ("P10", 2, 1, 0.5, 50.0, 1),
    ]


def test_arrival_day_stats_are_idempotent_on_replay(
    spark, feed, output, options, dictionary
):
    job = provinces.ArrivalDayStats(spark, output, dictionary)
    feed.send(make_recharge())
    feed.send(make_recharge("9999"), minutes=12 * 60)
    crash_and_recover(job, feed.stream(), options)
    assert [row[2:] for row in collect_sorted_rows(job.result())] == [
        (1, 0.0, 0),
        (1, 1.0, 1),
    ]


def test_submit_matches_notification_up_to_one_hour_before_or_after(
    spark, feed, output, options
):
    job = UnansweredSubmits(spark, output)
    notification_delays = {
        f"202403051200{suffix}": minutes
        for suffix, minutes in zip("abcd", (-60.01, -60, 60, 60.01))
    }
    for request_id, minutes in notification_delays.items():
        if minutes == 60:
            feed.send(
                *(submit(request=request_id) for request_id in notification_delays)
            )
            assert job.run_through([feed.stream()], options).count() == 3
        feed.send(make_recharge(request=request_id), minutes=minutes)
    crash_and_recover(job, feed.stream(), options)
    assert collect_sorted_rows(job.result(), "request_id") == [
        ("202403051200a",),
        ("202403051200d",),
    ]


def test_late_order_merges_adjacent_sessions(spark, feed, output, options):
    job = AddressSessions(spark, output)
    for minutes in (0, 60, 90.01):
        feed.send(make_order(1), minutes=minutes)
    assert job.run_through([feed.stream()], options).count() == 3
    feed.send(make_order(1), minutes=30)
    crash_and_recover(job, feed.stream(), options)
    assert collect_sorted_rows(job.result().drop("ip_num")) == [
        (minutes_after_noon(0), minutes_after_noon(60), 3, 3),
        (minutes_after_noon(90.01), minutes_after_noon(90.01), 1, 1),
    ]


def test_address_heavy_hitters_count_replayed_batch_once(spark, feed, output, options):
    job = AddressHeavyHitters(spark, output)
    feed.send(make_order(ip="0.0.0.7"), make_order(ip="0.0.0.007"))
    crash_and_recover(job, feed.stream(), options)
    assert collect_sorted_rows(job.result()) == [(7, 2, 2)]


def test_backlog_is_ingested_exactly_once_at_configured_rate(
    spark, feed, output, options, tmp_path
):
    job = RawIngestion(spark, output)
    for _ in range(2):
        feed.send("é", None)
        feed.send("é")
        job.run(feed.stream(), replace(options, interval="100 milliseconds"))
    assert collect_sorted_rows(job.result()) == [(0, NOON.date(), 6, 2, 8, 0, 5)]
    assert len(list(tmp_path.glob("progress/landing/commits/[0-9]"))) == 4


def test_consumer_migration_from_own_end_offsets_consumes_nothing(
    spark, feed, tmp_path
):
    feed.send(make_order(1), make_order(2), "junk")
    positions = spark.createDataFrame(
        table(POSITIONS_SCHEMA, [("order", 0, 1), ("old-orders", 0, 9)])
    )
    for run_index, expected_counts in enumerate([(2, 2), (0, 0)]):
        job = ConsumerMigration(spark, f"{tmp_path}/output{run_index}", positions)
        new_records = job.new_records({"order": feed.stream()})
        positions = job.run_through(
            [new_records], RunOptions(f"{tmp_path}/progress{run_index}")
        )
        assert collect_sorted_rows(positions) == [
            ("old-orders", 0, 0, 0, 9),
            ("order", 0, *expected_counts, 3),
        ]


def test_ordered_replay_delivers_each_record_once_in_seq_order(
    spark, awkward_dir, options
):
    log = StoredLog(spark, f"{awkward_dir}/order_log.parquet")
    batches = []
    records = log.stream_in_order(min_batches=4)
    start_foreach_batch(
        records,
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
        options,
        "all",
    ).awaitTermination()
    assert len(batches) == 4
    assert [record for batch in batches for record in batch] == collect_sorted_rows(
        log.records()
    )


def test_partitioned_log_is_streamed_in_place(spark, tmp_path, output, options):
    for seq in range(6):
        partition_dir = tmp_path / "log" / f"hour={seq}" / "partition_no=3"
        partition_dir.mkdir(parents=True)
        record = table(RECORDS_SCHEMA, [(seq, 3, NOON, make_recharge())]).drop_columns(
            "partition_no"
        )
        pq.write_table(record, partition_dir / "records.parquet")
    records = StoredLog(spark, f"{tmp_path}/log").stream()
    job = time_buckets.HourlyTotals(spark, output)
    job.run(records.filter("partition_no = 3"), options)
    assert job.table.last_batch() == 1
    assert collect_sorted_rows(job.result()) == [(NOON, 6, 6, 6, 60)]


@pytest.mark.parametrize("files", [1, 8])
def test_replay_splits_runs_limits_batches_and_deletes_scratch_files_for_any_layout(
    spark, tmp_path, options, files
):
    (tmp_path / "log").mkdir()
    for file_index in range(files):
        rows = [
            (seq, 0, minutes_after_noon(seq), "x")
            for seq in range(file_index, 64, files)
        ]
        pq.write_table(
            table(RECORDS_SCHEMA, rows), tmp_path / "log" / f"{file_index}.parquet"
        )
    log = StoredLog(spark, f"{tmp_path}/log")
    scratch_files = []

    def collect_batches(stream_df, query_name: str) -> list[list[int]]:
        batches = []

        def capture_batch(batch_df, _):
            scratch_files.extend(
                (materialized_df := materialize(batch_df)).inputFiles()
            )
            batches.append([row.seq for row in materialized_df.collect()])

        start_foreach_batch(
            stream_df, capture_batch, options, query_name
        ).awaitTermination()
        return batches

    seqs_per_run = [
        sorted(sum(collect_batches(stream_df, "runs"), []))
        for stream_df in log.replay_around(minutes_after_noon(20))
    ]
    assert seqs_per_run == [list(range(20)), list(range(20, 64))]
    rate_limited_batches = collect_batches(
        StoredLog(spark, log.path, batch_bytes=log.size_bytes // 3).stream_paced(),
        "paced",
    )
    assert (
        sorted(sum(rate_limited_batches, [])) == list(range(64))
        and max(map(len, rate_limited_batches)) <= 64 // 3
    )
    assert scratch_files and not any(glob_paths(spark, file) for file in scratch_files)


def test_monthly_recurrence_fails_on_out_of_order_seq(spark, feed, output, options):
    job, feed.next_seq = MonthlyRecurrence(spark, output), 5
    feed.send(make_payment(30))
    job.run(feed.stream(), options)
    feed.next_seq = 0
    feed.send(make_payment(10), make_payment(20))
    with pytest.raises(StreamingQueryException, match="comes after a later one"):
        job.run(feed.stream(), options)


def test_monthly_recurrence_has_no_shuffle_after_aggregation(
    spark, feed, output, options, monkeypatch
):
    job, plans = MonthlyRecurrence(spark, output), []
    feed.send(make_payment(10))
    job.run(feed.stream(), options)
    monkeypatch.setattr(
        job.figures,
        "upsert",
        lambda updates_df, _: plans.append(get_executed_plan(updates_df)),
    )
    feed.send(make_payment(20))
    job.run(feed.stream(), options)
    downstream_plan, aggregation, _ = plans[0].partition("collect_list")
    assert aggregation and "Exchange" not in downstream_plan


def test_monthly_recurrence_handles_duplicate_rows_missing_phones_and_empty_batches(
    spark, output
):
    job = MonthlyRecurrence(spark, output)
    batches = [
        [],
        [(0, None)],
        [(1, make_payment(10, None))] * 2 + [(2, make_payment(4, ""))],
        [(3, make_payment(-1, None))] * 2,
    ]
    for batch_id, batch in enumerate(batches):
        job.process(
            spark.createDataFrame(
                table(
                    RECORDS_SCHEMA, [(seq, 0, None, payload) for seq, payload in batch]
                )
            ),
            batch_id,
        )
    assert collect_sorted_rows(
        job.figures.current(), "phone", "money", "cnt", "last_seq"
    ) == [("", 4.0, 1, 2), (None, 0.5, 4, 3)]
    assert collect_sorted_rows(job.quarantine.read(), "seq", "reason") == [
        (0, "bad_json")
    ]


def test_state_store_uses_configured_partition_count(
    spark, feed, output, options, tmp_path
):
    feed.send(make_recharge())
    time_buckets.HourlyTotals(spark, output).run(
        feed.stream(), replace(options, state_partitions=3)
    )
    assert len(list(tmp_path.glob("progress/aggregate/state/0/[0-9]"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_stored_sessions_are_filtered_by_address_before_shuffle(
    spark, feed, output, options
):
    job = AddressSessions(spark, output)
    for octet in range(16):
        feed.send(make_order(ip=f"0.0.0.{octet}"), minutes=7 * octet % 16)
    job.run(feed.stream(), options)
    nearby_sessions = job._nearby(
        materialize(job.result().filter("ip_num = 3")),
        timestamp_literal(minutes_after_noon(-999)),
        timestamp_literal(minutes_after_noon(999)),
    )
    assert collect_sorted_rows(nearby_sessions, "ip_num") == [(3,)]
    stored_side_plan = re.search(
        r"BroadcastHashJoin [^\n]*LeftSemi(.*?)FileScan",
        get_executed_plan(nearby_sessions),
        re.DOTALL,
    )[1]
    assert not re.search("Exchange|Sort", stored_side_plan)


def test_payment_totals_read_source_once(spark, feed, output, options):
    feed.send(make_payment(), "junk")
    (query,) = PaymentTotals(spark, output).start(feed.stream(), options)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
