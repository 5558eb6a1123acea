"""Tests for model accuracy on holdout periods, data leakage, and degenerate inputs."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    NOON,
    make_payment,
    make_recharge,
    records,
    collect_sorted_rows,
)
from tests.comparison import run_sql
from tillstream.functions.times import timestamp_literal
from tillstream.models.flow_forecast import forecast_week
from tillstream.models.phone_lapse import score_lapses
from tillstream.models.recharge_failure import score_failures
from tillstream.models.spend_segments import cluster_phones_by_spend
from tillstream.models.suspicious_phones import compute_suspicion_scores
from tillstream.operators.classify import parse_gateway_messages
from tillstream.operators.decode import decode_payments
from tillstream.plans import payments, recharges
from tillstream.plans.plain_sql import build_statement
from tillstream.plans.recharges import TRAINING_CUTOFF
from tillstream.sources.data_folder import DataFolder

TRAINING_PERIOD_FILTER = f"request_minute < {timestamp_literal(TRAINING_CUTOFF)}"


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, build_statement(name)).to_pandas()


def to_indexed_pandas(df, *keys: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(keys)).sort_index()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_failure_model_is_accurate_without_label_leakage(spark, medium_dir):
    reference = (
        run_reference_query(medium_dir, "named_recharges").set_index("seq").sort_index()
    )
    failed = 1 - reference.is_success
    is_training = reference.request_minute < "2024-03-25"
    scored = to_indexed_pandas(
        recharges.recharge_failure_model(spark, medium_dir), "seq"
    )
    assert scored.failed.to_dict() == failed[~is_training].to_dict()
    assert area_under_curve(scored.failed, scored.fail_probability) >= 0.7
    assert scored.fail_probability.mean() == pytest.approx(
        failed[is_training].mean(), abs=0.05
    )

    flipped_df = DataFolder(spark, medium_dir).messages()
    flipped_df = flipped_df.selectExpr(
        "* EXCEPT (failed)",
        f"if({TRAINING_PERIOD_FILTER}, failed, 1 - failed) AS failed",
    )
    rescored = to_indexed_pandas(score_failures(flipped_df, TRAINING_CUTOFF), "seq")
    assert np.allclose(
        rescored.fail_probability, scored.fail_probability, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize(
    "past",
    [[], [make_recharge()], [make_recharge(), make_recharge("9999", code="200")]],
)
def test_failure_model_scores_edge_cases_with_minimal_training_data(spark, past):
    holdout = [
        make_recharge("9999", fee, code, "202404010000")
        for fee, code in [(None, ""), (-5, "new")]
    ]
    scored_df = score_failures(
        parse_gateway_messages(records(spark, past + holdout)), TRAINING_CUTOFF
    )
    assert [
        0 < probability < 1
        for (probability,) in collect_sorted_rows(scored_df, "fail_probability")
    ] == [True, True]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium_dir):
    reference = run_reference_query(medium_dir, "named_recharges").query(
        "is_success and province_code != ''"
    )
    baseline = (
        reference.query(
            "'2024-03-04' <= request_minute < '2024-03-25'"
        ).province.value_counts()
        / 504
    )
    forecast = to_indexed_pandas(
        recharges.hourly_flow_forecast(spark, medium_dir), "province", "hour"
    )
    assert (
        len(forecast)
        == 168 * reference.query("request_minute < '2024-03-25'").province.nunique()
    )
    assert forecast.actual_orders.sum() == len(
        reference.query("'2024-03-25' <= request_minute < '2024-04-01'")
    )
    error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert (
        error
        <= 0.9 * forecast.actual_orders.sub(baseline, level="province").abs().sum()
    )

    data = DataFolder(spark, medium_dir)
    train_only_forecast_df = forecast_week(
        data.messages().where(TRAINING_PERIOD_FILTER),
        data.dictionary(),
        TRAINING_CUTOFF,
    )
    assert to_indexed_pandas(
        train_only_forecast_df, "province", "hour"
    ).forecast_orders.equals(forecast.forecast_orders)


def test_lapse_model_is_accurate_without_data_leakage(spark, medium_dir):
    valid_payments = run_reference_query(medium_dir, "payments_valid").dropna(
        subset=["phone", "paid_at"]
    )
    scored = to_indexed_pandas(payments.phone_lapse_model(spark, medium_dir), "phone")
    active_phones = set(
        valid_payments.query("'2024-03-01' <= paid_at < '2024-04-01'").phone
    )
    past_payments = valid_payments.query("paid_at < '2024-03-01'").phone.value_counts()
    assert scored.past_payments.to_dict() == past_payments.to_dict()
    assert set(scored.index[scored.lapsed == 1]) == set(scored.index) - active_phones
    assert area_under_curve(scored.lapsed, scored.lapse_probability) >= 0.85

    train_df = DataFolder(spark, medium_dir).payments().where("month < '2024-03'")
    rescored = to_indexed_pandas(score_lapses(train_df, 2024, 3), "phone")
    assert np.allclose(
        rescored.lapse_probability, scored.lapse_probability, rtol=0, atol=1e-9
    )


def test_segments_are_compact_and_assign_phones_to_nearest_centroid(spark, medium_dir):
    positive_payments = run_reference_query(medium_dir, "payments_valid").query(
        "money > 0"
    )
    phones = to_indexed_pandas(
        payments.phone_spend_segments(spark, medium_dir), "phone"
    )
    assert phones.payments.to_dict() == positive_payments.phone.value_counts().to_dict()
    features = np.log(phones[["payments", "avg_money"]])
    centroids = features.groupby(phones.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == phones.segment).mean() >= 0.97
    assert (
        distances.min(axis=1).sum()
        <= 0.35 * ((features - features.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("amounts", [[5], [5, 5, 9], [5, 5, 5.0001, 5.0002, 5.0003]])
def test_small_input_yields_one_segment_per_distinct_point(spark, amounts):
    payments_df = decode_payments(
        records(
            spark, [make_payment(amount, str(n)) for n, amount in enumerate(amounts)]
        )
    )
    pairs = set(
        collect_sorted_rows(
            cluster_phones_by_spend(payments_df), "avg_money", "segment"
        )
    )
    assert sorted(segment for _, segment in pairs) == list(range(len(set(amounts))))


def test_injected_anomalies_get_highest_suspicion_scores(spark):
    def make_payment_at(phone: str, amount: float, offset_hours: float) -> str:
        return make_payment(
            amount, phone, f"{NOON + timedelta(hours=offset_hours):%Y-%m-%d %H:%M:%S}"
        )

    rng = random.Random(19)
    payloads = [
        make_payment_at(
            f"{phone}", rng.choice([10, 20, 30, 50, 100]), 24 * day + rng.gauss(0, 3)
        )
        for phone in range(300)
        for day in range(rng.randint(1, 8))
    ]
    for n in range(6):
        payloads += [
            make_payment_at("refunds", -20, 24 * n),
            make_payment_at("night", 20, 24 * n + 15),
        ]
        payloads.append(make_payment_at("rapid", 20, n / 100))
    payloads.append(make_payment_at("amount", 90_000, 0))
    ranking = to_indexed_pandas(
        compute_suspicion_scores(decode_payments(records(spark, payloads))), "phone"
    )
    assert len(ranking) == 304
    assert list(ranking.place) == list(
        ranking.score.rank(method="min", ascending=False)
    )
    top_signals = ranking.query("place <= 4").main_signal
    assert top_signals.to_dict() == {
        name: name for name in ("refunds", "night", "rapid", "amount")
    }
