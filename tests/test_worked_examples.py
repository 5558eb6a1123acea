"""Tests for catalog queries using small synthetic inputs and hand-calculated expected rows."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.awkward_data import write_dataset
from tests.builders import (
    NOON,
    format_ipv4,
    make_order,
    make_payment,
    make_recharge,
    collect_sorted_rows,
    make_ip_rule,
    submit,
)
from tillstream.plans.catalog import QUERIES

DAY, NEXT_DAY = NOON.date(), date(2024, 3, 6)
MIDNIGHT = datetime(2024, 3, 6, tzinfo=UTC)
MAX_IP_ADDRESS = 2**32 - 1
LOOKUPS = {
    "province": ["100 A", "200 B", "201 B"],
    "province_update": ["201 b", "999 New"],
    "ip_rule": [
        make_ip_rule(10, 19, "A"),
        make_ip_rule(20, 29, "A"),
        make_ip_rule(25, 35, "C"),
        make_ip_rule(40, 49, "B"),
        make_ip_rule(0, 10, ""),
        "junk",
    ],
    "ip_rule_update": [make_ip_rule(0, 19, "A"), make_ip_rule(20, 29, "B")],
}


def utc_datetime(*parts: int) -> datetime:
    return datetime(2024, *parts, tzinfo=UTC)


def make_order_from_ip(ip_num: int, fee: float, **fields: str) -> str:
    return make_order(fee, format_ipv4(ip_num), **fields)


@pytest.fixture
def query(spark, tmp_path):
    """Return a query runner. Each log entry is a (payload, arrival time) tuple, or a payload that arrives at noon."""

    def run_query(name: str, positions=(), snapshot=(), **logs: list) -> list[tuple]:
        def build_rows(feed: str) -> list[tuple]:
            messages = (
                entry if isinstance(entry, tuple) else (entry, NOON)
                for entry in logs.get(feed, ())
            )
            return [
                (seq, 0, arrival_time, payload)
                for seq, (payload, arrival_time) in enumerate(messages)
            ]

        feeds = {feed: build_rows(feed) for feed in ("recharge", "payment", "order")}
        return collect_sorted_rows(
            QUERIES[name](
                spark, write_dataset(tmp_path, feeds, LOOKUPS, positions, snapshot, 2)
            )
        )

    return run_query


def test_rejected_ip_rules_with_valid_bounds_report_affected_sales(query):
    result = query(
        "ip_rule_rejects",
        order=[
            make_order_from_ip(5, 1),
            make_order_from_ip(10, 2),
            make_order_from_ip(35, 4),
            make_order_from_ip(36, 8),
        ],
    )
    assert [(line_no, reason, *metrics) for line_no, reason, _, *metrics in result] == [
        (3, "overlapping", 1, 4),
        (5, "malformed", 1, 1),
        (6, "malformed", 0, 0),
    ]


def test_unknown_province_codes_exclude_empty_codes_and_other_services(query):
    log = [
        make_recharge(code="9"),
        (make_recharge("1", code="9"), MIDNIGHT),
        make_recharge(code=""),
        submit(code="8"),
        make_recharge(),
    ]
    assert query("unknown_province_codes", recharge=log) == [
        ("9", 2, 1, 10, NOON, MIDNIGHT)
    ]


def test_fully_consumed_partition_has_no_lag(query):
    positions = [("order", 0, 1), ("payment", 0, 1), ("elsewhere", 0, 1)]
    assert query(
        "consumer_lag",
        positions,
        order=["read", "é", (None, MIDNIGHT)],
        payment=["read"],
    ) == [
        ("order", 0, 2, 2, NOON, MIDNIGHT),
        ("payment", 0, 0, 0, None, None),
    ]


def test_reconciliation_assigns_first_matching_status_to_each_request(query):
    a, b, c, d, e, f = (f"202403051200{suffix}" for suffix in "abcdef")
    log = [submit(request=request_id) for request_id in (a, b, c, d, e)] + [
        make_recharge(request=request_id) for request_id in (a, b, b, f)
    ]
    log += [make_recharge(fee="7", request=c), make_recharge("9", request=d)]
    assert query("request_reconciliation", recharge=log) == [
        (DAY, "amount_mismatch", 1, 10, 7),
        (DAY, "counted_twice", 1, 10, 20),
        (DAY, "failed", 1, 10, 0),
        (DAY, "settled", 1, 10, 10),
        (DAY, "unanswered", 1, 10, 0),
        (DAY, "unsolicited", 1, 0, 10),
    ]


def test_ip_range_coverage_merges_adjacent_ranges_and_reports_gaps(query):
    expected = [
        (0, 9, "", 0),
        (10, 29, "A", 2),
        (30, 39, "", 0),
        (40, 49, "B", 1),
        (50, MAX_IP_ADDRESS, "", 0),
    ]
    assert query("ip_range_coverage") == expected


def test_duplicate_is_counted_on_its_arrival_date(query):
    log = [
        make_order(5),
        "junk",
        "junk",
        (make_order(5), MIDNIGHT),
        (make_order(6), MIDNIGHT),
    ]
    expected = [("order", DAY, 3, 2, 0, 5, 0), ("order", NEXT_DAY, 2, 0, 1, 11, 5)]
    assert query("feed_control_totals", order=log) == expected


def test_record_is_late_only_when_delay_exceeds_allowed_lateness(query):
    log = [
        (make_payment(1), NOON + timedelta(seconds=600)),
        (make_payment(2), NOON + timedelta(seconds=600.001)),
    ]
    result = query("arrival_lateness_profile", payment=log)
    assert [row[1:] for row in result[:3]] == [
        (120, 2, 1, 3),
        (600, 1, 0.5, 2),
        (3600, 0, 0, 0),
    ]


def test_other_services_are_classified_as_failures_with_empty_province(query):
    assert query(
        "recharge_classify",
        recharge=[make_recharge(), make_recharge("0", code="7"), submit()],
    ) == [
        (0, "202403051200", NOON, 1, 1, 0, 10, "100", "A"),
        (1, "202403051200", NOON, 1, 0, 1, 0, "7", ""),
        (2, "202403051200", NOON, 0, 0, 1, 0, "", ""),
    ]


def test_previous_rank_requires_preceding_calendar_day(query):
    requests = [
        ("100", "02282359"),
        ("200", "02282359"),
        ("200", "02290000"),
        ("200", "03020000"),
    ]
    result = query(
        "daily_province_ranking",
        recharge=[
            make_recharge(code=code, request=f"2024{request_time}")
            for code, request_time in requests
        ],
    )
    assert result == [
        (date(2024, 2, 28), "A", 1, None, 1, 100),
        (date(2024, 2, 28), "B", 2, None, 1, 100),
        (date(2024, 2, 29), "B", 1, 2, 1, 100),
        (date(2024, 3, 2), "B", 1, None, 1, 100),
    ]


def test_rollup_totals_count_distinct_requests_across_provinces(query):
    assert query(
        "recharge_rollup", recharge=[make_recharge(), make_recharge("9", code="")]
    ) == [
        ("day", DAY, None, 2, 1, 1, 10),
        ("day_province", DAY, "", 1, 1, 1, 0),
        ("day_province", DAY, "A", 1, 0, 1, 10),
        ("province", None, "", 1, 1, 1, 0),
        ("province", None, "A", 1, 0, 1, 10),
        ("total", None, None, 2, 1, 1, 10),
    ]


def test_province_rename_restates_only_updated_codes(query):
    log = [
        make_recharge(code="200"),
        make_recharge("9", code="201"),
        make_recharge(code="999"),
        make_recharge(code=""),
    ]
    expected = [("", "New", 1, 0, 10), ("B", "B", 1, 0, 10), ("B", "b", 1, 1, 0)]
    assert query("province_rename_restatement", recharge=log) == expected


def test_failure_codes_use_exact_string_match(query):
    log = [make_recharge(), make_recharge("0000 ", fee="x"), *[make_recharge("0")] * 3]
    assert query("failure_code_breakdown", recharge=log) == [
        ("A", "0", 3, 0.75, 30),
        ("A", "0000 ", 1, 0.25, 0),
    ]


def test_outage_spans_midnight_but_ends_at_hour_without_records(query):
    log = [
        make_recharge("9", request=f"202403{hour}00")
        for hour in ("0523", "0600", "0602")
        for _ in range(5)
    ]
    log += [make_recharge(request="202403060000")] * 5 + [
        make_recharge("9", request="202403060300")
    ] * 4
    expected = [
        ("100", "A", utc_datetime(3, 5, 23), 2, 15, 10),
        ("100", "A", utc_datetime(3, 6, 2), 1, 5, 5),
    ]
    assert query("province_outages", recharge=log) == expected


def test_anomaly_baseline_window_is_exactly_one_week(query):
    log = [
        make_recharge("9", request="202403051100"),
        make_recharge("9"),
        *[make_recharge()] * 4,
    ]
    result = query(
        "failure_rate_anomalies",
        recharge=log + [make_recharge("9", request="202403121200")] * 4,
    )
    assert result == [("100", utc_datetime(3, 12, 12), 4, 4, 0.2, pytest.approx(4))]


def test_latency_percentiles_are_not_interpolated(query):
    log = [
        make_recharge(receiveNotifyTime=f"20240305{notify_time}")
        for notify_time in ("120000", "120001", "120003", "120100", "115959")
    ]
    assert query("notify_latency_percentiles", recharge=[*log, make_recharge("9")]) == [
        ("A", False, 1, 0, None, None, None, None),
        ("A", True, 5, 4, 16, 1, 60, 60),
    ]


def test_moving_average_spans_midnight_while_daily_count_resets(query):
    result = query(
        "minute_trend",
        recharge=[
            *[make_recharge(request="202403052359")] * 3,
            submit(request="202403060013"),
        ],
    )
    assert len(result) == 2 * 1440
    assert [result[index][1:] for index in (1439, 1453, 1454)] == [
        (3, 3, 0.2, 3),
        (1, 0, 0.2, 0),
        (0, 0, 0, 0),
    ]


def test_week_over_week_distinguishes_zero_successes_from_missing_hour(query):
    log = [
        make_recharge(),
        submit(request="202403111200"),
        make_recharge(fee="15", request="202403121200"),
    ]
    assert query("hourly_week_over_week", recharge=log) == [
        (NOON, 1, 10, None, None, None),
        (utc_datetime(3, 11, 12), 0, 0, None, None, None),
        (utc_datetime(3, 12, 12), 1, 15, 0, 10, 0.5),
    ]


def test_daily_payment_groups_by_unparsed_date_string(query):
    log = [make_payment(5), make_payment(-2, None), make_payment(1, date="2024/03/05")]
    assert query("daily_payment", payment=log) == [("2024-03-05", 3), ("2024/03/05", 1)]


def test_rolling_seven_day_total_spans_months_while_month_to_date_resets(query):
    amounts_by_day = {"02-24": 1, "02-29": 2, "03-01": 4, "03-02": 8}
    result = query(
        "payment_month_to_date",
        payment=[
            make_payment(amount, date=f"2024-{day} 00:00:00")
            for day, amount in amounts_by_day.items()
        ],
    )
    assert [row[2:] for row in result] == [(1, 1, 1), (2, 3, 3), (4, 4, 7), (8, 12, 14)]


def test_top_phones_break_ties_by_code_point_and_have_null_share_for_zero_total(query):
    log = [
        make_payment(5, "a"),
        make_payment(5, "B"),
        make_payment(9, None),
        make_payment(0, "a", "2024-04-01"),
    ]
    expected = [
        ("2024-03", "B", 1, 1, 5, 0.5),
        ("2024-03", "a", 2, 1, 5, 0.5),
        ("2024-04", "a", 1, 1, 0, None),
    ]
    assert query("monthly_top_phones", payment=log) == expected


def test_cohort_retention_counts_phone_returning_after_inactive_month(query):
    payments = [
        ("a", "2024-02-01 00:00:00"),
        ("a", "2023-12-31 23:59:59"),
        ("b", "2023-12-01 00:00:00"),
    ]
    result = query(
        "phone_cohort_retention",
        payment=[make_payment(1, *fields) for fields in payments],
    )
    assert result == [("2023-12", 0, 2, 2, 1, 2), ("2023-12", 2, 1, 2, 0.5, 1)]


def test_categories_use_exact_string_match(query):
    log = [
        make_order(5),
        make_order(-1),
        make_order(2, kind="Books"),
        make_order(3, kind=""),
    ]
    assert query("sales_by_category", order=log) == [
        ("", 3),
        ("Books", 2),
        ("books", 4),
    ]


def test_cube_totals_count_distinct_buyers_across_provinces(query):
    assert query(
        "sales_province_category_cube",
        order=[make_order_from_ip(10, 1), make_order_from_ip(9, 2)],
    ) == [
        ("kind", None, "books", 2, 1, 3),
        ("province", "", None, 1, 1, 2),
        ("province", "A", None, 1, 1, 1),
        ("province_kind", "", "books", 1, 1, 2),
        ("province_kind", "A", "books", 1, 1, 1),
        ("total", None, None, 2, 1, 3),
    ]


def test_top_products_break_ties_by_code_point(query):
    result = query(
        "province_top_products",
        order=[make_order_from_ip(10, 1, product=name) for name in "edcbZzz"],
    )
    assert [(product, rank) for _, product, rank, *_ in result] == [
        ("Z", 2),
        ("b", 3),
        ("c", 4),
        ("d", 5),
        ("z", 1),
    ]


def test_ip_rule_update_fully_replaces_previous_rules(query):
    log = [
        make_order_from_ip(5, 1),
        make_order_from_ip(20, 2),
        make_order_from_ip(20, 2),
        make_order_from_ip(40, 8),
    ]
    assert query("sales_relocation", order=log) == [
        ("", "A", 1, 1, 1),
        ("A", "B", 2, 1, 4),
        ("B", "", 1, 1, 8),
    ]


def test_gaps_at_address_space_boundaries_have_one_adjacent_range(query):
    log = [
        make_order_from_ip(ip_num, 1) for ip_num in (0, 29, 30, 39, 39, MAX_IP_ADDRESS)
    ]
    expected = [
        (0, 9, None, "A", 1, 1, 1),
        (30, 39, "A", "B", 3, 2, 3),
        (50, MAX_IP_ADDRESS, "B", None, 1, 1, 1),
    ]
    assert query("unlocated_address_blocks", order=log) == expected


def test_scorecard_groups_recharges_by_request_date_and_orders_by_arrival_date(query):
    result = query(
        "province_daily_scorecard",
        recharge=[(make_recharge(), MIDNIGHT)],
        order=[(make_order_from_ip(10, 3), MIDNIGHT)],
    )
    assert result == [(DAY, "A", 1, 0, 10, 0, 0), (NEXT_DAY, "A", 0, 0, 0, 1, 3)]


def test_late_recharges_are_assigned_to_event_time_windows(query):
    log = [
        make_recharge(request="202402292359"),
        make_recharge("9", request="202402292300"),
    ]
    assert query("stream_tumbling_late", recharge=log) == [
        ("day", utc_datetime(2, 29), 2, 1, 10),
        ("hour", utc_datetime(2, 29, 23), 2, 1, 10),
        ("minute", utc_datetime(2, 29, 23), 1, 0, 0),
        ("minute", utc_datetime(2, 29, 23, 59), 1, 1, 10),
        ("month", utc_datetime(2, 1), 2, 1, 10),
    ]


def test_nested_object_with_duplicate_keys_is_profiled_as_object(query):
    payload = r'{"v": {"a": 1, "a": 2}, "\u0073": "{\"", "n": 1e999, "q": "1", "b": false, "l": [], "z": null}'
    field_types = {
        field: json_type
        for _, field, json_type, *_ in query("payload_field_drift", payment=[payload])
    }
    assert field_types == dict(
        v="object", s="string", n="number", q="string", b="boolean", l="array", z="null"
    )


@pytest.mark.parametrize("weeks, idle_weeks", [(1, 0), (6, 0), (1, 5)])
def test_forecast_matches_constant_weekly_volume_despite_outlier_timestamp(
    query, weeks, idle_weeks
):
    hours = (
        utc_datetime(3, 25) - timedelta(weeks=idle_weeks, hours=hour_offset + 1)
        for hour_offset in range(168 * weeks)
    )
    log = [
        make_recharge(request="200001010000"),
        *(make_recharge(request=f"{hour:%Y%m%d%H%M}") for hour in hours),
    ]
    assert sum(
        row[3] for row in query("hourly_flow_forecast", recharge=log)
    ) == pytest.approx(168, rel=0.02)


def test_phone_without_valid_timestamps_is_still_ranked(query):
    log = [
        *(make_payment(10, str(phone)) for phone in range(20)),
        *[make_payment(-90_000, "odd", "2024/03/05 12:00:00")] * 9,
    ]
    ranking = query("suspicious_phone_scores", payment=log)
    assert len(ranking) == 21 and ranking[0][:2] == (1, "odd")
