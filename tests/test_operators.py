"""Tests comparing the skew-handling operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import collect_sorted_rows, table
from tillstream.operators.components import connected_components
from tillstream.operators.frequent import (
    SUMMARY_SCHEMA,
    update_frequency_summary,
    find_frequent_addresses,
)
from tillstream.operators.recurrence import compute_monthly_recurrence
from tillstream.storage import materialize

PAYMENTS_SCHEMA = pa.schema(
    {
        "month": pa.string(),
        "phone": pa.string(),
        "seq": pa.int64(),
        "money": pa.float64(),
    }
)


def compute_expected_figures(payments: list[tuple]) -> dict:
    state = defaultdict(lambda: (0.0, 0))
    for month, phone, _, amount in sorted(payments, key=lambda payment: payment[2]):
        money, count = state[month, phone]
        state[month, phone] = ((money + amount) / (count + 1), count + 1)
    return state


def assert_figures_match(result_df, payments: list[tuple]) -> None:
    actual = {
        (month, phone): (money, count)
        for month, phone, money, count in collect_sorted_rows(result_df)
    }
    assert actual == {
        key: pytest.approx(value, rel=1e-13)
        for key, value in compute_expected_figures(payments).items()
    }


@pytest.fixture(scope="module")
def payments() -> list[tuple]:
    rng = random.Random(11)
    phones = ["busy"] * 20 + [None] * 5 + [f"{number}" for number in range(35)]
    months = ["2024-02", "2024-03"]
    return [
        (
            rng.choice(months),
            rng.choice(phones),
            seq,
            rng.uniform(1, 10) ** rng.randint(0, 13),
        )
        for seq in rng.sample(range(-(10**6), 10**6), 600)
    ]


def test_monthly_recurrence_differs_from_arithmetic_mean(spark):
    payments = [("2024-03", "001", seq, 10.0 * seq) for seq in (3, 1, 2)]
    result_df = compute_monthly_recurrence(
        spark.createDataFrame(table(PAYMENTS_SCHEMA, payments))
    )
    assert collect_sorted_rows(result_df) == [("2024-03", "001", 15.0, 3)]


@pytest.mark.parametrize("block_rows", [1, 4, 1000])
def test_monthly_recurrence_is_independent_of_block_size(spark, payments, block_rows):
    df = spark.createDataFrame(table(PAYMENTS_SCHEMA, payments))
    assert_figures_match(
        compute_monthly_recurrence(df, block_rows=block_rows), payments
    )


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_monthly_recurrence_resumes_from_previous_state(spark, payments, block_rows):
    df = spark.createDataFrame(table(PAYMENTS_SCHEMA, payments))
    state_df = materialize(compute_monthly_recurrence(df.filter("seq < 0")))
    assert_figures_match(
        compute_monthly_recurrence(df.filter("seq >= 0"), state_df, block_rows),
        payments,
    )


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_check_order_tracks_last_seq_and_rejects_out_of_order_payments(
    spark, payments, block_rows
):
    df = spark.createDataFrame(table(PAYMENTS_SCHEMA, payments))
    state_df = materialize(
        compute_monthly_recurrence(df.filter("seq < 0"), check_order=True)
    )
    result_df = materialize(
        compute_monthly_recurrence(
            df.filter("seq >= 0"), state_df, block_rows, check_order=True
        )
    )
    assert_figures_match(result_df.drop("last_seq"), payments)
    assert collect_sorted_rows(
        result_df, "month", "phone", "last_seq"
    ) == collect_sorted_rows(df.groupBy("month", "phone").max("seq"))
    replayed_seq = max(
        seq for _, phone, seq, _ in payments if phone == "busy" and seq < 0
    )
    with pytest.raises(
        SparkRuntimeException, match=f"payment {replayed_seq} comes after a later one"
    ):
        compute_monthly_recurrence(
            df.filter(f"seq >= 0 OR seq = {replayed_seq}"),
            state_df,
            block_rows,
            check_order=True,
        ).collect()


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(13)
    chain = rng.sample(range(1000), 400)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(2001, 2300))]
    edges += [tuple(rng.sample(range(3000, 3300), 2)) for _ in range(120)] * 2
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        table(pa.schema({"a": pa.int64(), "b": pa.int64()}), edges)
    )
    actual = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        actual[component].append(node)
    assert sorted(map(tuple, actual.values())) == sorted(
        {tuple(sorted(nodes)) for nodes in expected.values()}
    )


def test_frequency_summary_stays_within_error_bound_across_skewed_batches(spark):
    rng, max_counters = random.Random(17), 19
    batches = [
        [rng.randrange(100, 5000) for _ in range(900)] + [1] * 20,
        [],
        [2] * 200 + [3] * 60 + list(range(40, 60)) * 10,
        [rng.randrange(100, 5000) for _ in range(400)] + [1] * 190,
    ]
    summary_df = spark.createDataFrame([], SUMMARY_SCHEMA)
    for batch in batches:
        orders_df = spark.createDataFrame(
            pa.table({"ip_num": pa.array(batch, pa.int64())})
        )
        summary_df = materialize(
            update_frequency_summary(summary_df, orders_df, max_counters)
        )
        assert len(summary_df.first().counters) <= max_counters

    exact_counts = Counter(address for batch in batches for address in batch)
    heavy_hitters = collect_sorted_rows(
        find_frequent_addresses(summary_df, 0.1, max_counters)
    )
    assert [address for address, _, _ in heavy_hitters] == [1, 2]
    for address, estimated_count, total_orders in heavy_hitters:
        assert total_orders == exact_counts.total()
        assert (
            0
            <= exact_counts[address] - estimated_count
            <= total_orders / (max_counters + 1)
        )
