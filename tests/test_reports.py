"""Tests for the core report metrics, using examples small enough to verify by hand."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    NOON,
    format_ipv4,
    make_lines_df,
    make_order,
    make_payment,
    make_recharge,
    records,
    collect_sorted_rows,
    make_ip_rule,
)
from tillstream.operators.classify import parse_gateway_messages
from tillstream.operators.decode import decode_orders, decode_payments
from tillstream.operators.ip_ranges import load_rules
from tillstream.operators.provinces import load_dictionary
from tillstream.reports import feed_quality, households, payments, sales, subscribers
from tillstream.reports import recharge as top_ups

EIGHT, NINE, TEN = (datetime(2019, 8, 29, hour, tzinfo=UTC) for hour in (8, 9, 10))


@pytest.fixture(scope="module")
def messages(spark):
    payloads = [
        make_recharge("0000", "100", "100", "20190829080100"),
        make_recharge("9999", "50", "100", "20190829080130"),
        make_recharge("0000", "70", "200", "20190829080200", serviceName="otherReq"),
        make_recharge("0000", 30.5, "200", "20190829085959"),
        make_recharge("9999", "10", "998", "20190829090000"),
        make_recharge("0000", "20", "999", "20190829090010"),
        make_recharge("9999", "40", "100", "20190829080145"),
        make_recharge(None, None, None, "20190829100000", serviceName="otherReq"),
        make_recharge("0000", "5", "", "20190829090100"),
    ]
    return parse_gateway_messages(records(spark, payloads))


@pytest.fixture(scope="module")
def dictionary(spark):
    return load_dictionary(make_lines_df(spark, ["100 Old", "200 Beta", "100 Alpha"]))


def make_payments_df(spark, *seconds_after_noon: int):
    dates = [
        f"{NOON + timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S}"
        for seconds in seconds_after_noon
    ]
    return decode_payments(
        records(spark, [make_payment(n, date=date) for n, date in enumerate(dates, 1)])
    )


def test_totals_include_only_recharges_and_minute_counts_include_all_services(messages):
    assert collect_sorted_rows(top_ups.totals(messages)) == [(Decimal("155.5"), 4, 7)]
    assert [
        count
        for _, count in collect_sorted_rows(top_ups.count_messages_per_minute(messages))
    ] == [3, 1, 1, 2, 1, 1]


def test_hourly_flow_reports_zeros_for_hours_without_successes(messages):
    expected = [(EIGHT, 2, Decimal("130.5")), (NINE, 2, 25), (TEN, 0, 0)]
    assert collect_sorted_rows(top_ups.hourly_flow(messages)) == expected


def test_unknown_provinces_group_by_code_in_hourly_failures_and_by_name_in_order_stats(
    messages, dictionary
):
    assert collect_sorted_rows(top_ups.count_hourly_failures(messages, dictionary)) == [
        ("100", "Alpha", EIGHT, 2),
        ("200", "Beta", EIGHT, 0),
        ("998", "", NINE, 1),
        ("999", "", NINE, 0),
    ]
    expected = [("", 2, 0.5, 1), ("Alpha", 3, 0.7, 2), ("Beta", 1, 0.0, 0)]
    assert collect_sorted_rows(top_ups.order_stats(messages, dictionary)) == expected


def test_top_provinces_include_success_rate(messages, dictionary):
    top_provinces_df = top_ups.get_top_provinces(
        top_ups.aggregate_outcomes_by_province(messages, dictionary), places=2
    )
    assert collect_sorted_rows(top_provinces_df) == [
        (1, "Alpha", 3, 33.3),
        (2, "", 2, 50.0),
    ]


def test_monthly_average_groups_null_phones_separately(spark):
    payloads = [
        make_payment(10),
        make_payment(20),
        make_payment(30),
        make_payment(1, None),
        make_payment(2, "null"),
    ]
    averages_df = payments.compute_monthly_average(
        decode_payments(records(spark, payloads))
    )
    expected = [("001", 20.0, 3), ("null", 2.0, 1), (None, 1.0, 1)]
    assert collect_sorted_rows(averages_df, "phone", "avg_money", "cnt") == expected


def test_burst_window_has_inclusive_bounds_and_spans_midnight(spark):
    midnight = 12 * 3600
    seconds_after_noon = [
        midnight - 300,
        midnight - 1,
        midnight + 300,
        midnight + 300,
        midnight + 600,
    ]
    expected = [("001", NOON + timedelta(seconds=midnight + 300), 4, 10)]
    assert (
        collect_sorted_rows(
            subscribers.detect_payment_bursts(
                make_payments_df(spark, *seconds_after_noon)
            )
        )
        == expected
    )


def test_median_gap_includes_tied_timestamps_and_cross_day_gaps(spark):
    profile_df = subscribers.build_payment_profile(
        make_payments_df(spark, 900_000, 0, 5, 15, 900_000)
    )
    columns = ("payments", "last_money", "median_gap_seconds", "longest_gap_seconds")
    assert collect_sorted_rows(profile_df, *columns) == [(5, 5, 7.5, 899_985)]


def test_revenue_includes_orders_with_no_matching_ip_rule(spark):
    payloads = [
        make_order(10, "1.0.1.0"),
        make_order(20.5, "1.0.3.255"),
        make_order(30, "1.1.0.255"),
        make_order(7, "1.0.4.0"),
    ]
    rule_lines = [
        make_ip_rule(16777472, 16778239, "Alpha"),
        make_ip_rule(16779264, 16843007, "Beta"),
    ]
    orders_df = decode_orders(records(spark, payloads))
    province_revenue_df = sales.compute_revenue_by_province(
        orders_df, load_rules(make_lines_df(spark, rule_lines))
    )
    assert collect_sorted_rows(province_revenue_df) == [
        ("", 7),
        ("Alpha", Decimal("30.5")),
        ("Beta", 30),
    ]
    assert collect_sorted_rows(sales.compute_revenue(orders_df)) == [(Decimal("67.5"),)]


def test_ip_address_links_buyers_only_if_shared_by_at_most_twenty(spark):
    payloads = [
        make_order(1, format_ipv4(size), buyer=f"{size}-{n:02}")
        for size in (20, 21)
        for n in range(size)
    ]
    groups_df = households.build_buyer_groups(
        decode_orders(records(spark, payloads * 2))
    )
    assert collect_sorted_rows(groups_df.drop("buyer").distinct()) == [
        ("20-00", 20, 40),
        *((f"21-{n:02}", 1, 2) for n in range(21)),
    ]


def test_schema_drift_profile_counts_each_record_once_per_field_and_type(spark):
    payloads = [
        '{"a": 1, "\\u0061": 2.5, "b": "1", "c": null}',
        f'{{"a": 1e400, "b": {"9" * 50}, "": {{"hidden": [1]}}}}',
        '{"a": true} trailing',
    ]
    profile_df = feed_quality.profile_schema_drift(
        {"payment": records(spark, payloads)}
    )
    assert collect_sorted_rows(profile_df, "field", "json_type", "records") == [
        ("", "object", 1),
        ("a", "number", 2),
        ("b", "number", 1),
        ("b", "string", 1),
        ("c", "null", 1),
    ]
