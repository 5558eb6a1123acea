"""Tests for rate-limited backlog consumption. All payments, including malformed ones, are synthetic."""

from itertools import batched

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    RECORDS_SCHEMA,
    make_payment,
    records,
    collect_sorted_rows,
    table,
)
from tillstream.streaming.pacing import RateLimitedConsumer


def test_backlog_read_count_is_independent_of_batch_count(spark, tmp_path):
    def count_records_read(rate: int) -> int:
        read_count = spark.sparkContext.accumulator(0)
        count_read_udf = F.udf(
            lambda seq: read_count.add(1) or True, "boolean"
        ).asNondeterministic()
        consumer = RateLimitedConsumer(spark, f"{tmp_path}/{rate}")
        consumer.run(
            records(spark, [make_payment()] * 6).filter(count_read_udf("seq")),
            rate,
            interval=1,
            wait=False,
        )
        assert collect_sorted_rows(consumer.result(), "records") == [(rate,)] * (
            6 // rate
        )
        return read_count.value

    assert count_records_read(rate=1) == count_records_read(rate=6)


@pytest.mark.parametrize("wait", [False, True])
def test_appends_correct_records_per_batch_despite_seq_gaps(
    spark, tmp_path, monkeypatch, wait
):
    monkeypatch.setattr("tillstream.streaming.pacing.ROWS_PER_TASK", 4)
    monkeypatch.setattr("tillstream.frames.ROWS_PER_TASK", 4)
    seqs = {
        0: [-(2**63), 2**62, *range(2**62 + 14, 2**62 + 21)],
        1: [-3, 0, 15, 16, 17, 255, 4096, 10**12],
        2: [7],
    }
    rows = [
        (seq, partition, NOON, "{" if seq == 16 else make_payment(2))
        for partition in seqs
        for seq in reversed(seqs[partition])
    ]
    backlog_df = spark.createDataFrame(table(RECORDS_SCHEMA, rows))
    consumer = RateLimitedConsumer(spark, str(tmp_path))
    for rate, max_batches in (200, 1), (300, None), (300, None):
        consumer.run(
            backlog_df, rate, interval=0.01, max_batches=max_batches, wait=wait
        )
    assert collect_sorted_rows(consumer.result()) == sorted(
        (
            batch_no,
            partition,
            len(batch),
            batch[0],
            batch[-1] + 1,
            sum(2 for seq in batch if seq != 16),
        )
        for partition, partition_seqs in seqs.items()
        for batch_no, batch in enumerate(
            [partition_seqs[:2], *batched(partition_seqs[2:], 3)], start=1
        )
    )
    assert len(list(tmp_path.glob("ledger/*/_SUCCESS"))) == 4
