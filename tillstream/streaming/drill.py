"""Fault injection to verify that a job recovers from a crash between writing and committing a batch."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillstream.streaming.job import RunOptions, StreamJob


class InjectedFailure(Exception):
    """Raised to simulate a crash during a recovery drill."""


def crash_and_recover(
    job: StreamJob, records: DataFrame, options: RunOptions
) -> int | None:
    """Fail ``job`` between writing and committing its next batch, then rerun it to completion.

    Returns the ID of the replayed batch, or None if there was nothing to process.
    """
    failed_batch_ids: list[int] = []

    def inject_failure(batch_id: int) -> None:
        failed_batch_ids.append(batch_id)
        raise InjectedFailure(
            f"recovery drill: batch {batch_id} is written but not recorded"
        )

    try:
        job.run(records, replace(options, after_batch=inject_failure))
    except StreamingQueryException:
        if not failed_batch_ids:
            raise
    job.run(records, options)
    return failed_batch_ids[0] if failed_batch_ids else None
