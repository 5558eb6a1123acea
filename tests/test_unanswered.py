"""Tests for matching submits to notifications across micro-batches. All messages, valid or malformed, are synthetic."""

from datetime import timedelta

import pytest

from tests.builders import (
    NOON,
    RECORDS_SCHEMA,
    make_recharge,
    collect_sorted_rows,
    submit,
    table,
)
from tests.test_query_plans import get_executed_plan
from tillstream.functions.times import HOUR
from tillstream.operators.answers import build_answer_intervals
from tillstream.operators.decode import decode_recharges
from tillstream.session import overrides
from tillstream.sinks.tables import BatchTable
from tillstream.storage import materialize
from tillstream.streaming.unanswered import UnansweredSubmits

A, B, C, D = (f"202403051200{suffix}" for suffix in "abcd")


def make_batch_df(spark, *records: tuple[int, float | None, str | None]):
    """Build a batch DataFrame from (seq, minutes after noon, payload) tuples."""
    rows = [
        (
            seq,
            0,
            None if minutes is None else NOON + timedelta(minutes=minutes),
            payload,
        )
        for seq, minutes, payload in records
    ]
    return spark.createDataFrame(table(RECORDS_SCHEMA, rows))


@pytest.fixture
def job(spark, tmp_path):
    return UnansweredSubmits(spark, str(tmp_path))


def test_batch_reads_only_stored_intervals_that_can_match_its_submits(
    spark, job, monkeypatch
):
    captured_reads = []

    def capture_intervals(df):
        if "answered_id" in df.columns:
            with overrides(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
                captured_reads.append(
                    (collect_sorted_rows(df, "answered_id"), get_executed_plan(df))
                )
        return materialize(df)

    notifications = [
        (0, -600, make_recharge(request=A)),
        (1, 0, make_recharge(request=B)),
        (2, 0, make_recharge(request=C)),
    ]
    job.process(make_batch_df(spark, *notifications), 0)
    monkeypatch.setattr(
        "tillstream.streaming.unanswered.materialize", capture_intervals
    )
    submits = [
        (seq, 30, submit(request=request_id))
        for seq, request_id in enumerate((A, B, D), 3)
    ]
    job.process(
        make_batch_df(
            spark,
            *submits,
            (6, 30, make_recharge(request=C)),
            (7, 30, make_recharge(request=D)),
        ),
        1,
    )
    [(intervals, plan)] = captured_reads
    assert intervals == [(B,)]
    assert "GreaterThanOrEqual(last_hour," in plan
    assert collect_sorted_rows(job.result(), "request_id") == [(A,)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_edge_case_records_and_one_sided_batches_in_any_order(
    spark, job, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr("tillstream.operators.lookup.BROADCAST_BYTES", -1)
    duplicate = (2, 0, submit(request=A, code=None, fee=None))
    steps = [
        ([], []),
        ([(0, 0, None), (1, 0, submit(request=None))], []),
        ([duplicate, duplicate, (3, None, submit(request=B))], [2, 2, 3]),
        (
            [
                (4, 60, make_recharge(request=A)),
                (5, 0, make_recharge(request=B)),
                (6, 900, make_recharge(request=C)),
            ],
            [3],
        ),
        ([(7, None, make_recharge(request=D)), (8, None, submit(request=D))], [3, 8]),
        ([(9, 120, submit(request=A)), (10, 120.01, submit(request=A))], [3, 8, 10]),
        (
            [(11, 840, submit(request=C)), (12, -60.01, submit(request=B))],
            [3, 8, 10, 12],
        ),
        ([(13, -120, make_recharge(request=B))], [3, 8, 10]),
    ]
    for batch_id, (records, expected_pending_seqs) in enumerate(steps):
        job.process(make_batch_df(spark, *records), batch_id)
        assert [
            seq for (seq,) in collect_sorted_rows(job.result(), "seq")
        ] == expected_pending_seqs


def test_replay_completes_batch_that_failed_after_writing_intervals(
    spark, job, monkeypatch
):
    def fail_upsert(df, batch_id):
        raise OSError("table is down")

    job.process(make_batch_df(spark, (0, 0, submit(request=A))), 0)
    records = [
        (1, 5, make_recharge(request=A)),
        (2, 5, submit(request=A)),
        (3, 5, submit(request=B)),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="table is down"):
        patch.setattr(job.waiting, "upsert", fail_upsert)
        job.process(make_batch_df(spark, *records), 1)
    job.process(make_batch_df(spark, *records), 1)
    assert (collect_sorted_rows(job.result(), "seq"), job.periods.read().count()) == (
        [(3,)],
        1,
    )


def test_intervals_stored_without_last_hour_column_still_match(spark, job):
    legacy_table = BatchTable(
        spark,
        job.periods.path,
        "answered_id string, covered_from timestamp, covered_to timestamp",
    )
    legacy_table.append(
        build_answer_intervals(
            decode_recharges(make_batch_df(spark, (0, 0, make_recharge(request=A)))),
            HOUR,
        ),
        0,
    )
    job.process(
        make_batch_df(spark, (1, 30, submit(request=A)), (2, 30, submit(request=B))), 1
    )
    assert collect_sorted_rows(job.result(), "request_id") == [(B,)]
