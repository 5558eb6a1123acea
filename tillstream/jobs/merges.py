"""Tables maintained by merging incremental loads of raw records.

Load IDs must increase, and repeating a load is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import project, summarize
from tillstream.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, total
from tillstream.functions.times import parse_compact_time, utc_date
from tillstream.jobs.loads import IncrementalTable
from tillstream.operators.decode import IS_RECHARGE, decode_payments, decode_recharges
from tillstream.sinks.tables import KeyedTable


class RequestStatus(IncrementalTable):
    """The latest status of each top-up request, deduplicated so retries don't count as new orders.

    The latest notification is kept, with ties broken by the highest ``seq``. Missing or unparseable
    timestamps rank lowest. The result is therefore independent of how records are split into loads.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        value_schema = f"""seq bigint, result_code string, province_code string, charge_fee {AMOUNT_TYPE},
            notified_at timestamp, notifications bigint, request_day date"""
        self.table = KeyedTable(
            spark, output, "request_id string", value_schema, cluster_by="request_day"
        )

    def apply(self, records: DataFrame, load_id: int) -> None:
        """Upsert the latest status of each request from gateway records."""
        notifications = project(
            decode_recharges(records).filter(IS_RECHARGE),
            "*",
            notified_at=parse_compact_time("notify_time"),
            request_day=utc_date("request_minute"),
            notifications="1L",
        )
        self.table.merge(
            _latest_per_request(notifications), load_id, _latest_per_request
        )

    def read(self) -> DataFrame:
        """Return one row per request, including its notification count."""
        return self.table.current().drop("request_day")


def _latest_per_request(notifications: DataFrame) -> DataFrame:
    requests = summarize(
        notifications,
        "request_id",
        latest="max(struct(notified_at, seq, result_code, province_code, charge_fee, request_day))",
        notifications="sum(notifications)",
    )
    return requests.select("request_id", "latest.*", "notifications")


class DailyPayments(IncrementalTable):
    """Published daily payment totals. Each load restates only the affected days."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        value_schema = f"amount {TOTAL_TYPE}, amount_before {TOTAL_TYPE}, added_payments bigint, load_id bigint"
        self.table = KeyedTable(spark, output, "day string", value_schema)

    def apply(self, records: DataFrame, load_id: int) -> None:
        """Merge new and late-arriving payments into the totals for their payment dates."""
        daily_totals = summarize(
            decode_payments(records), "day", amount=total("money"), payments="count(*)"
        )

        def restate_totals(rows: DataFrame) -> DataFrame:
            return summarize(
                rows,
                "day",
                amount=total("amount"),
                amount_before="max(if(is_stored, amount, NULL))",
                added_payments="sum(payments)",
                load_id=str(load_id),
            )

        self.table.merge(daily_totals, load_id, restate_totals)

    def restatement(self) -> DataFrame:
        """Return each day's total before and after the latest load, along with the merge action."""
        in_latest_load = f"load_id = {self.table.last_batch() or 0}"
        return project(
            self.table.current(),
            "day",
            published_amount=f"if({in_latest_load}, amount_before, amount)",
            amount="amount",
            added_payments=f"if({in_latest_load}, added_payments, 0)",
            action=f"""CASE
                WHEN NOT {in_latest_load} THEN 'unchanged'
                WHEN amount_before IS NULL THEN 'insert'
                ELSE 'update'
            END""",
        )
