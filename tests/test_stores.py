"""Tests for the key-value stores, relational tables, and topics."""

import json
from contextlib import nullcontext
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import (
    NOON,
    make_lines_df,
    make_order,
    make_payment,
    make_recharge,
    records,
    collect_sorted_rows,
)
from tillstream.jobs.backfill import backfill
from tillstream.jobs.store import publish_dictionary, rebuild_metrics
from tillstream.operators.classify import parse_gateway_messages
from tillstream.operators.decode import decode_orders, decode_payments
from tillstream.operators.ip_ranges import load_rules
from tillstream.sinks.database import (
    Database,
    TableRows,
    get_configured_database,
    create_in_memory_database,
)
from tillstream.sinks.keyed_store import ParquetStore, RedisStore
from tillstream.sources.topics import FolderTopic, from_kafka, open_topic


def test_publish_dictionary_upserts_without_deleting_entries(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    for lines in (
        ["01 One", "02 Two"],
        ["02 Deux", "03 Trois"],
        ["02 Deux", "03 Trois"],
    ):
        publish_dictionary(make_lines_df(spark, lines), store)
    assert collect_sorted_rows(store.read(), "field", "value") == [
        ("01", "One"),
        ("02", "Deux"),
        ("03", "Trois"),
    ]


def test_rebuild_overwrites_all_metrics_and_preserves_dictionary(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    initial_values = "('exam:fee', 'allFee', '14'), ('exam:prov', 'Stray', '1'), ('dict:city', '01', 'One')"
    store.upsert(
        spark.sql(f"VALUES {initial_values}").toDF("store_key", "field", "value")
    )
    rebuild_metrics(
        parse_gateway_messages(records(spark, [make_recharge(fee="2.5")])),
        decode_payments(
            records(spark, [make_payment(1, None), make_payment(2, "null")])
        ),
        decode_orders(records(spark, [make_order(7)])),
        load_rules(make_lines_df(spark, [])),
        store,
    )
    assert collect_sorted_rows(store.read("double")) == [
        ("bs:countPerMin", "202403051200", 1),
        ("bs:facts", "orderCount", 1),
        ("bs:facts", "orderSucCount", 1),
        ("bs:facts", "paymentSum", 2.5),
        ("dict:city", "01", None),
        ("exam:fee", "allFee", 7),
        ("exam:kindFee", "books", 7),
        ("exam:prov", "", 7),
        ("work:DayPayment", "2024-03-05", 3),
        ("work:null:2024-03", "cnt", 2),
        ("work:null:2024-03", "money", 1.5),
    ]


def test_redis_upsert_sets_values_in_bounded_batches(spark, tmp_path):
    class RecordingClient:
        """Fake Redis client that writes each pipeline's commands to a separate file."""

        def __enter__(self):
            self.commands = []
            return self

        def __exit__(self, *exc_info):
            assert not self.commands

        def pipeline(self, transaction):
            return self

        def hset(self, *command):
            self.commands.append(command)

        def execute(self):
            (tmp_path / uuid4().hex).write_text(json.dumps(self.commands))
            self.commands = []

    entries_df = spark.range(0, 7, 1, 2).selectExpr(
        "'k' AS store_key", "string(id) AS field", "id AS value"
    )
    RedisStore(RecordingClient, commands_per_trip=3).upsert(entries_df)
    batches = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert max(map(len, batches)) == 3
    assert sorted(command for batch in batches for command in batch) == [
        ["k", f"{n}", f"{n}"] for n in range(7)
    ]


def test_load_is_atomic_and_deduplicates_rows_from_task_retries(spark):
    database = create_in_memory_database(spark)
    duplicate_rows = TableRows(
        "first_table", {"n": "id"}, spark.range(2).union(spark.range(2))
    )
    valid_rows = TableRows("second_table", {"n": "id"}, spark.range(1))
    invalid_rows = TableRows("second_table", {"n": "'text'"}, spark.range(1))
    database.load("one", [duplicate_rows, valid_rows])
    with pytest.raises(Py4JJavaError):
        database.load("two", [duplicate_rows, invalid_rows])
    assert collect_sorted_rows(database.read("first_table")) == [(0,), (1,)]
    assert database.load("two", [valid_rows])
    assert (
        database.read(
            "(SELECT tableid FROM sys.systables WHERE tabletype = 'T') t"
        ).count()
        == 3
    )


@pytest.mark.parametrize("split_by", ["n", "hour", "same"])
def test_partitioned_jdbc_read_returns_all_rows(spark, monkeypatch, split_by):
    monkeypatch.setattr("tillstream.sinks.database.ROWS_PER_TASK", 10)
    columns = {
        "n": "nullif(id, 7)",
        "hour": "timestamp_seconds(1700000000 + 3600 * nullif(id, 9))",
        "same": "5",
    }
    database = create_in_memory_database(spark)
    database.load("one", [TableRows("readings", columns, spark.range(35))])
    partitioned_df = database.read("readings", split_by)
    assert partitioned_df.rdd.getNumPartitions() == 4
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
        database.read("readings")
    )


def test_configured_database_requires_jdbc_url(spark):
    with pytest.raises(ValueError, match="spark.tillstream.jdbc.url"):
        get_configured_database(spark)


def test_backfill_publishes_every_line_with_unique_seq(spark, tmp_path):
    lines = ["a", "", "  ", "a", '"é,', "x" * 100_000]
    (tmp_path / "old.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        backfill(spark, f"{tmp_path}/old.log", topic)
    payloads_by_seq = dict(collect_sorted_rows(topic.read(spark), "seq", "payload"))
    assert list(payloads_by_seq.values()) == lines * 2


def test_folder_topic_distributes_records_evenly_across_partitions(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), partitions=3)
    topic.publish(spark.range(0, 60, 1, 2).selectExpr("'same' AS payload"))
    assert collect_sorted_rows(topic.read(spark).groupBy("partition_no").count()) == [
        (0, 20),
        (1, 20),
        (2, 20),
    ]


def test_kafka_topic_reads_from_earliest_offsets_in_bounded_batches(spark):
    topic = open_topic(
        "kafka://a.example:9092,b.example:9092/top-ups?minPartitions=64", 500
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "top-ups",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }
    kafka_df = spark.createDataFrame(
        [("é".encode(), 3, 17, NOON)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert collect_sorted_rows(from_kafka(kafka_df)) == [(17, 3, NOON, "é")]


def test_kafka_topic_starts_from_given_offsets():
    options = open_topic("kafka://a.example:9092/top-ups?partitions=3").reader_options(
        {1: 40}
    )
    assert json.loads(options["startingOffsets"]) == {
        "top-ups": {"0": -2, "1": 40, "2": -2}
    }
    assert "partitions" not in options


def test_redis_restore_deletes_stale_metrics_and_preserves_other_keys(spark, tmp_path):
    class FileBackedClient(nullcontext):
        """Fake Redis client that stores each hash field in a separate file."""

        def __enter__(self):
            return self

        def pipeline(self, transaction):
            return self

        def hset(self, store_key, field, value):
            (tmp_path / f"{store_key} {field}").write_text(value)

        def execute(self):
            pass

        def scan_iter(self, match, count):
            return {file.name.split()[0] for file in tmp_path.glob(match)}

        def unlink(self, *store_keys):
            for file in [
                file
                for store_key in store_keys
                for file in tmp_path.glob(f"{store_key} *")
            ]:
                file.unlink()

    for entry in ("exam:prov", "Stray"), ("exam:prov", "Alpha"), ("dict:city", "01"):
        FileBackedClient().hset(*entry, "old")
    entries_df = spark.sql(
        "SELECT 'exam:prov' AS store_key, 'Alpha' AS field, '5' AS value"
    )
    RedisStore(FileBackedClient).restore(entries_df, ["exam:"])
    stored = {file.name: file.read_text() for file in tmp_path.iterdir()}
    assert stored == {"exam:prov Alpha": "5", "dict:city 01": "old"}


def test_load_rejects_strings_longer_than_configured_text_length(spark):
    rows = [TableRows("long_names", {"label": "repeat('x', 600)"}, spark.range(1))]
    with pytest.raises(ValueError, match="textLength"):
        create_in_memory_database(spark).load("one", rows)
    assert Database(
        spark, create_in_memory_database(spark).url, {"textLength": "600"}
    ).load("one", rows)


def test_concurrent_runs_of_same_load_commit_exactly_once(spark, monkeypatch):
    database = create_in_memory_database(spark)
    rows = [TableRows("numbers", {"n": "id"}, spark.range(2))]
    original_stage = database._stage

    def stage_after_competing_load(*args):
        assert Database(spark, database.url).load("same", rows)
        return original_stage(*args)

    monkeypatch.setattr(database, "_stage", stage_after_competing_load)
    assert not database.load("same", rows)
    assert database.read("numbers").count() == 2
