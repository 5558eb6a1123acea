"""Tests for the physical plan properties that determine query performance at scale."""

import re

import pytest

from tillstream.plans.catalog import QUERIES
from tillstream.sinks.tables import KeyedTable

SINGLE_PASS_QUERIES = [
    "recharge_decode",
    "recharge_classify",
    "province_order_stats",
    "province_top10",
    "daily_province_ranking",
    "recharge_rollup",
    "notify_latency_percentiles",
    "minute_trend",
    "hourly_week_over_week",
    "payment_month_to_date",
    "monthly_top_phones",
    "phone_payment_profile",
    "phone_cohort_retention",
    "payment_bursts",
    "feed_control_totals",
    "province_daily_scorecard",
    "sales_relocation",
    "unlocated_address_blocks",
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plan(spark, awkward_dir):
    """Return a function that gets a query's physical plan over multi-file logs, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_executed_plan(QUERIES[name](session, awkward_dir))


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_each_log_is_scanned_and_parsed_once_in_jvm(plan, name):
    plan_text = plan(name)
    scanned_logs = re.findall(r"(\w+)_log\.parquet", plan_text)
    assert scanned_logs and len(scanned_logs) == len(set(scanned_logs))
    assert plan_text.count("from_json(") == len(set(scanned_logs) - {"order"})
    assert not re.search(
        "NestedLoop|Cartesian|Python|Exchange SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("recharge_decode", 0),
        ("ip_range_join", 0),
        ("hourly_flow", 1),
        ("phone_payment_profile", 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan, name, shuffles):
    assert plan(name).count("Exchange hashpartitioning") == shuffles


def test_report_scan_is_pruned_to_payload_column(plan):
    assert "ReadSchema: struct<payload:string>" in plan("hourly_flow")


@pytest.mark.parametrize("name", ["monthly_top_phones", "province_top_products"])
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_keyed_table_pushes_key_filter_down_to_file_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", "twice bigint")
    for batch_id in (0, 1):
        table.upsert(spark.range(3).selectExpr("id", "2 * id AS twice"), batch_id)
    assert "GreaterThan(id,1)" in get_executed_plan(table.current().filter("id > 1"))
