"""Builders for small test inputs. All messages, phone numbers, addresses and names are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.topics import FolderTopic

RECORDS_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "partition_no": pa.int64(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "payload": pa.string(),
    }
)
LINES_SCHEMA = pa.schema({"line_no": pa.int64(), "line_text": pa.string()})
POSITIONS_SCHEMA = pa.schema(
    {"topic": pa.string(), "partition_no": pa.int64(), "next_seq": pa.int64()}
)
SNAPSHOT_SCHEMA = pa.schema(
    {"store_key": pa.string(), "field": pa.string(), "value": pa.string()}
)
NOON = datetime(2024, 3, 5, 12, tzinfo=UTC)


def table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_recharge(
    result="0000", fee="10", code="100", request="20240305120000", **overrides
) -> str:
    message = {
        "serviceName": "reChargeNotifyReq",
        "bussinessRst": result,
        "chargefee": fee,
        "provinceCode": code,
        "requestId": request,
    }
    return json.dumps(message | overrides)


def submit(**overrides) -> str:
    return make_recharge(serviceName="topupSubmitReq", **overrides)


def make_payment(money=10, phone="001", date="2024-03-05 12:00:00") -> str:
    return json.dumps({"date": date, "phoneNum": phone, "money": money})


def make_order(fee=10, ip="1.0.1.0", kind="books", buyer="ann", product="atlas") -> str:
    return f"{buyer} {ip} {kind} {product} {fee}"


def make_ip_rule(start_ip, end_ip, province) -> str:
    return f"-|-|{start_ip}|{end_ip}|-|-|{province}"


def format_ipv4(address: int) -> str:
    return ".".join(str(octet) for octet in address.to_bytes(4))


def records(
    spark: SparkSession, payloads: Iterable[str | None], first_seq: int = 0
) -> DataFrame:
    rows = [(seq, 0, NOON, payload) for seq, payload in enumerate(payloads, first_seq)]
    return spark.createDataFrame(table(RECORDS_SCHEMA, rows))


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a DataFrame of numbered lines, stored in reverse order."""
    return spark.createDataFrame(
        table(LINES_SCHEMA, reversed(list(enumerate(lines, start=1))))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    sorted_table = arrow_table.sort_by(
        [(name, "ascending") for name in arrow_table.schema.names]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


class TopicFixture:
    """A file-backed topic that tests populate one batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.next_seq = 0

    def send(self, *payloads: str | None, minutes: float = 0) -> None:
        """Write one file of records with an arrival time ``minutes`` after noon."""
        arrived_at = NOON + timedelta(minutes=minutes)
        rows = [
            (seq, 0, arrived_at, payload)
            for seq, payload in enumerate(payloads, self.next_seq)
        ]
        pq.write_table(
            table(RECORDS_SCHEMA, rows), self.folder / f"{self.next_seq}.parquet"
        )
        self.next_seq += len(rows)

    def stream(self) -> DataFrame:
        return FolderTopic(str(self.folder), batch_limit=1).stream(self.spark)
