"""Tests comparing sketch-based queries with exact counts."""

from datetime import timedelta

import pytest

from tests.builders import make_order, records, collect_sorted_rows
from tests.comparison import run_sql
from tillstream.operators.decode import decode_orders
from tillstream.plans import payments, sales, streams
from tillstream.plans.plain_sql import build_statement
from tillstream.reports import estimates


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, name: str):
    return run_sql(data_dir, build_statement(name)).to_pandas()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_phone_estimates_are_within_five_percent(spark, data_dir):
    payments_df = run_reference_query(data_dir, "payments_valid").dropna(subset="phone")
    expected = [
        (grain, period, len(phones), approx_count(phones.nunique()))
        for grain in ("day", "month")
        for period, phones in payments_df.groupby(grain).phone
    ]
    assert (
        collect_sorted_rows(payments.approx_active_phones(spark, data_dir)) == expected
    )


def test_phone_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    payments_df = spark.range(600_000).selectExpr(
        "concat('2024-03-0', id div 200000) AS day", "string(id % 250000) AS phone"
    )
    sketches = estimates.build_daily_phone_sketches(payments_df)
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 17_000
    assert collect_sorted_rows(estimates.estimate_active_phones(sketches))[-2:] == [
        ("day", "2024-03-02", 200_000, approx_count(200_000)),
        ("month", "2024-03", 600_000, approx_count(250_000)),
    ]


def test_rolling_distinct_ip_estimates_are_within_five_percent(spark, data_dir):
    expected = []
    for province, orders in run_reference_query(data_dir, "orders_located").groupby(
        "province"
    ):
        days = orders.arrived_at.dt.date
        for day in sorted(set(days)):
            window_ips = orders.ip_num[days.between(day - timedelta(days=6), day)]
            expected.append(
                (province, day, len(window_ips), approx_count(window_ips.nunique()))
            )
    assert (
        collect_sorted_rows(sales.approx_rolling_addresses(spark, data_dir)) == expected
    )


def test_quantiles_are_observed_fees_within_rank_error(spark, data_dir):
    fees_by_kind = dict(
        list(run_reference_query(data_dir, "orders_valid").groupby("kind").fee)
    )
    actual = collect_sorted_rows(sales.approx_order_amount_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == list(fees_by_kind)
    for kind, count, min_fee, *quantiles, max_fee in actual:
        fees = fees_by_kind[kind]
        assert (count, min_fee, max_fee) == (len(fees), fees.min(), fees.max())
        for probability, fee in zip((0.5, 0.9, 0.99), quantiles):
            assert fee in set(fees)
            assert (fees < fee).sum() <= (probability + 0.005) * count + 1
            assert (fees <= fee).sum() >= (probability - 0.005) * count - 1


def test_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    orders = spark.range(500_000).selectExpr(
        "'books' AS kind", "CAST(id AS decimal(18,4)) AS fee"
    )
    (quantiles,) = collect_sorted_rows(
        estimates.estimate_order_value_quantiles(orders),
        "p50_fee",
        "p90_fee",
        "p99_fee",
    )
    assert list(map(int, quantiles)) == pytest.approx(
        [250_000, 450_000, 495_000], abs=2500
    )


def test_quantile_preserves_eighteen_digit_precision(spark):
    orders = decode_orders(records(spark, [make_order("99999999999999.9999")]))
    ((median,),) = collect_sorted_rows(
        estimates.estimate_order_value_quantiles(orders), "p50_fee"
    )
    assert str(median) == "99999999999999.9999"


def test_reports_all_heavy_hitter_ips_with_bounded_count_error(spark, data_dir):
    exact_counts = run_reference_query(data_dir, "orders_valid").ip_num.value_counts()
    heavy_hitters = collect_sorted_rows(streams.stream_heavy_addresses(spark, data_dir))
    assert {row[0] for row in heavy_hitters} >= set(
        exact_counts.index[exact_counts >= 0.005 * exact_counts.sum()]
    )
    for ip, estimated_count, total_orders in heavy_hitters:
        assert total_orders == exact_counts.sum()
        assert exact_counts[ip] >= 0.004 * total_orders
        assert abs(estimated_count - exact_counts[ip]) <= 0.001 * total_orders
