"""Track submitted recharges that have no matching gateway notification."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import cached, project, compute_global_aggregates, union_all
from tillstream.functions.amounts import AMOUNT_TYPE
from tillstream.functions.times import HOUR, bucket_number
from tillstream.operators.answers import (
    filter_answered_submits,
    build_answer_intervals,
    unanswered,
)
from tillstream.operators.decode import IS_RECHARGE, IS_SUBMIT, decode_recharges
from tillstream.operators.lookup import Lookup, size_bound_expr
from tillstream.sinks.tables import BatchTable, KeyedTable
from tillstream.storage import materialize
from tillstream.streaming.job import ForeachBatchJob

_SUBMIT_COLUMNS = ("seq", "request_id", "arrived_at", "province_code", "charge_fee")


class _Extent(NamedTuple):
    """Batch statistics: request ID range, earliest arrival hour and upper bounds on the IDs' size in bytes."""

    first_request: str | None
    last_request: str | None
    first_hour: int | None
    submitted_bytes: int
    notified_bytes: int

    @classmethod
    def of(cls, messages: DataFrame) -> "_Extent":
        """Compute the statistics for a batch in a single pass."""
        stats = compute_global_aggregates(
            messages.select("request_id", "arrived_at", "is_submit"),
            first_request="min(request_id)",
            last_request="max(request_id)",
            first_hour=bucket_number("min(arrived_at)", HOUR),
            submitted_bytes=size_bound_expr("request_id", copies="int(is_submit)"),
            notified_bytes=size_bound_expr("request_id", copies="int(NOT is_submit)"),
        )
        return cls(**stats)

    def narrow(self, request_lookup: Lookup, join_key: str, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``join_key`` matches a ``batch_request`` in ``request_lookup``."""
        # Request IDs have a timestamp prefix, so this range filter skips files from other days.
        in_range = df.filter(
            df[join_key].between(self.first_request, self.last_request)
        )
        return request_lookup.restrict(in_range, f"{join_key} = batch_request")


class UnansweredSubmits(ForeachBatchJob):
    """Maintain a table of submits with no recharge for the same request ID within the time tolerance.

    An unanswered submit is inserted on arrival and deleted once its answer arrives.
    Batches may arrive out of order; each looks up stored rows only for its own request IDs.
    """

    def __init__(self, spark: SparkSession, output: str, tolerance_seconds: int = HOUR):
        super().__init__(spark, output)
        self.tolerance = tolerance_seconds
        # Spark writes no statistics for timestamps, so ``last_hour`` stores ``covered_to`` as an hour number
        # that lets scans skip old intervals. Files without this column are read in full.
        self.periods = BatchTable(
            spark,
            f"{output}/covered_periods",
            "answered_id string, covered_from timestamp, covered_to timestamp, last_hour bigint",
            cluster_by="answered_id",
        )
        self.waiting = KeyedTable(
            spark,
            f"{output}/waiting",
            "partition_no bigint, seq bigint, request_id string, arrived_at timestamp",
            f"province_code string, charge_fee {AMOUNT_TYPE}",
            cluster_by="request_id",
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        submits_and_recharges = decode_recharges(records).filter(
            f"{IS_SUBMIT} OR {IS_RECHARGE}"
        )
        with cached(
            project(
                submits_and_recharges,
                "partition_no",
                *_SUBMIT_COLUMNS,
                is_submit=IS_SUBMIT,
            )
        ) as messages:
            batch_stats = _Extent.of(messages)
            if batch_stats.first_request is None:
                return
            # Stored rows have already been joined with each other: only new submits need checking against
            # stored intervals, and only new intervals can resolve a pending submit.
            submits = messages.filter("is_submit")
            stored_intervals = materialize(self._periods_for(submits, batch_stats))
            with cached(
                build_answer_intervals(messages.filter("NOT is_submit"), self.tolerance)
            ) as new_intervals:
                self.periods.append(
                    project(
                        new_intervals, "*", last_hour=bucket_number("covered_to", HOUR)
                    ),
                    batch_id,
                )
                inserts = unanswered(
                    submits,
                    union_all([new_intervals, stored_intervals]),
                    self.tolerance,
                )
                deletes = self._withdrawn_by(new_intervals, batch_stats)
                changes = [
                    project(inserts, "*", removed="false"),
                    project(deletes, "*", removed="true"),
                ]
                self.waiting.upsert(union_all(changes), batch_id)

    def _periods_for(self, submits: DataFrame, batch_stats: _Extent) -> DataFrame:
        """Return stored intervals for the submitted IDs, pruning those that ended before the batch's first hour."""
        intervals = self.periods.read()
        recent_intervals = intervals.filter(
            intervals.last_hour.isNull()
            | (intervals.last_hour >= batch_stats.first_hour)
        )
        submitted_lookup = Lookup(
            project(submits, batch_request="request_id").distinct(),
            batch_stats.submitted_bytes,
        )
        return batch_stats.narrow(
            submitted_lookup, "answered_id", recent_intervals.drop("last_hour")
        )

    def _withdrawn_by(self, intervals: DataFrame, batch_stats: _Extent) -> DataFrame:
        """Return pending submits covered by ``intervals``, pre-filtering both join sides to shared request IDs."""
        notified_lookup = Lookup(
            project(intervals, batch_request="answered_id"), batch_stats.notified_bytes
        )
        candidates = materialize(
            self.waiting.narrowed(
                partial(batch_stats.narrow, notified_lookup, "request_id")
            )
        )
        candidate_ids = project(candidates, awaited_id="request_id")
        candidate_lookup = Lookup(
            candidate_ids.distinct(),
            compute_global_aggregates(
                candidate_ids, size=size_bound_expr("awaited_id")
            )["size"],
        )
        return filter_answered_submits(
            candidates,
            candidate_lookup.restrict(intervals, "answered_id = awaited_id"),
            self.tolerance,
        )

    def result(self) -> DataFrame:
        """Return all unanswered submits, including those that may still be answered."""
        return self.waiting.current().select(*_SUBMIT_COLUMNS)
