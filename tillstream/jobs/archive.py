"""An incrementally loaded, typed archive of gateway messages."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import project, summarize
from tillstream.functions.amounts import AMOUNT_TYPE, total
from tillstream.functions.times import utc_date
from tillstream.jobs.loads import IncrementalTable
from tillstream.operators.decode import (
    IS_RECHARGE,
    IS_SUCCESS,
    RECHARGE_COLUMNS,
    check_recharges,
)
from tillstream.sinks.quarantine import open_quarantine_table, screened
from tillstream.sinks.tables import BatchTable

_SCHEMA = f"""
    seq bigint, partition_no bigint, arrived_at timestamp, service_name string, result_code string,
    charge_fee {AMOUNT_TYPE}, province_code string, request_id string, notify_time string,
    request_minute timestamp, request_day date
"""


class RechargeArchive(IncrementalTable):
    """Decoded messages partitioned by request day, with the invalid records beside them."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.messages = BatchTable(
            spark, f"{output}/messages", _SCHEMA, partition_by="request_day"
        )
        self.quarantine = open_quarantine_table(spark, f"{output}/quarantine")

    def apply(self, records: DataFrame, load_id: int) -> None:
        """Archive raw records under an increasing load ID. Repeating a load is a no-op.

        Late records are appended to their request day's partition without rewriting existing files.
        Rebalancing writes one file for a small partition and splits a large one across tasks.
        """
        with screened(check_recharges(records), "recharge", *RECHARGE_COLUMNS) as batch:
            if batch.rejected is not None:
                self.quarantine.append(batch.rejected, load_id)
            if batch.valid is not None:
                with_request_day = project(
                    batch.valid, "*", request_day=utc_date("request_minute")
                )
                self.messages.append(
                    with_request_day.hint("rebalance", "request_day"), load_id
                )

    def manifest(self, load_id: int) -> DataFrame:
        """Summarize the archive by request day, including the number of records added by ``load_id``."""
        return summarize(
            self.messages.read(),
            "request_day",
            records="count(*)",
            added_records=f"count_if(batch_id = {load_id})",
            recharges=f"count_if({IS_RECHARGE})",
            fee=total("charge_fee", where=IS_SUCCESS),
            first_seq="min(seq)",
            last_seq="max(seq)",
        )
