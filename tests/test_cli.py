"""End-to-end CLI tests, from input text files to stored results."""

import pytest

from tests.builders import make_order, collect_sorted_rows, make_ip_rule
from tests.comparison import assert_same_rows, run_sql
from tillstream.cli import main
from tillstream.plans.catalog import QUERIES
from tillstream.plans.plain_sql import build_statement
from tillstream.sinks.keyed_store import ParquetStore


def run(spark, command: str) -> None:
    main(command.split(), spark)


def test_text_log_is_backfilled_and_streamed_into_store(spark, tmp_path):
    (tmp_path / "orders.log").write_text(
        f"{make_order(3)}\nnot an order\n{make_order(4.5)}\n"
    )
    (tmp_path / "rules.txt").write_text(make_ip_rule(0, 2**31, "Alpha"))
    (tmp_path / "provinces.txt").write_text("100 Alpha")
    run(spark, f"backfill --text-files {tmp_path}/orders.log --topic {tmp_path}/topic")
    run(
        spark,
        f"publish-dictionary --dictionary {tmp_path}/provinces.txt --into {tmp_path}/store",
    )
    run(
        spark,
        f"order-revenue --source {tmp_path}/topic --rules {tmp_path}/rules.txt"
        f" --store {tmp_path}/store --output {tmp_path}/output --progress {tmp_path}/progress",
    )
    assert collect_sorted_rows(ParquetStore(spark, f"{tmp_path}/store").read()) == [
        ("dict:city", "100", "Alpha"),
        ("exam:fee", "allFee", "7.5"),
        ("exam:kindFee", "books", "7.5"),
        ("exam:prov", "Alpha", "7.5"),
    ]


def test_query_result_is_saved(spark, small_dir, tmp_path):
    run(spark, f"query sales_total --data {small_dir} --save {tmp_path}/total")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/total"),
        run_sql(small_dir, build_statement("sales_total")),
    )


def test_every_query_is_listed_with_a_description(capsys):
    main(["list-queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_missing_lookup_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main("order-revenue --source a --output b --progress c".split())
    assert "--rules" in capsys.readouterr().err
