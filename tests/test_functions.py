"""Edge-case tests for scalar functions. The malformed values are synthetic test data."""

from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tillstream.functions import addresses, amounts, times

VALID_AMOUNTS = {
    "10": "10",
    " +010.5 ": "10.5",
    "5.": "5",
    "-.5": "-0.5",
    "1.5E2": "150",
    "0.00005": "0.0001",
    "-0.00005": "-0.0001",
    "0.000049999999999999999999": "0",
    "99999999999999.99994": "99999999999999.9999",
    "1e-999999999": "0",
    "0e999999999": "0",
}
INVALID_AMOUNTS = [
    "",
    ".",
    "NaN",
    "Infinity",
    "1,000",
    "1d",
    "1\n",
    "\t1",
    "１２",
    "1e",
    "1e2147483647",
]
OVERFLOW_AMOUNTS = ["99999999999999.99995", "1e14", "9" * 60]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark):
    """Return a helper that evaluates a SQL function on each input string, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expr(build_expr, texts) -> dict:
        df = session.createDataFrame(pa.table({"text": list(texts)}))
        return dict(
            collect_sorted_rows(
                df.selectExpr("text", f"{build_expr('text')} AS result")
            )
        )

    return evaluate_expr


def test_parse_amount_returns_exact_decimal_or_null(evaluate):
    expected = {text: Decimal(value) for text, value in VALID_AMOUNTS.items()}
    expected |= dict.fromkeys(INVALID_AMOUNTS + OVERFLOW_AMOUNTS)
    assert evaluate(amounts.parse_amount, expected) == expected


def test_request_id_prefix_must_be_valid_minute_timestamp(evaluate):
    expected = {
        "202402292359-7": datetime(2024, 2, 29, 23, 59, tzinfo=UTC),
        "202403100230": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    }
    invalid_ids = [
        "202302290000",
        "202403012400",
        "202403010060",
        "000001010000",
        "20240301000",
        "+2024",
    ]
    expected |= dict.fromkeys(invalid_ids)
    assert evaluate(times.parse_leading_minute, expected) == expected


def test_timestamp_parsers_require_exact_format_match(evaluate):
    timestamp = datetime(2024, 3, 1, 8, 5, 59, tzinfo=UTC)
    compact = {
        "20240301080559": timestamp,
        "20240301080560": None,
        "20240301080559\n": None,
    }
    spaced = {
        "2024-03-01 08:05:59": timestamp,
        "2024-03-01T08:05:59": None,
        "2024-3-1 08:05:59": None,
    }
    assert evaluate(times.parse_compact_time, compact) == compact
    assert evaluate(times.parse_spaced_time, spaced) == spaced


def test_time_buckets_use_utc_before_and_after_unix_epoch(evaluate):
    expected = {"196912312359": "1969123123", "202403100230": "2024031002"}
    assert (
        evaluate(lambda t: times.hour_key(times.parse_leading_minute(t)), expected)
        == expected
    )
    month_starts = evaluate(
        lambda t: times.month_start(times.parse_leading_minute(t)), expected
    )
    assert list(month_starts.values()) == [
        datetime(1969, 12, 1, tzinfo=UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ]


def test_ip_addresses_require_four_decimal_octets(evaluate):
    expected = {"0.0.0.0": 0, "010.000.0.08": 167772168, "255.255.255.255": 2**32 - 1}
    expected |= dict.fromkeys(
        ["1.2.3", "1.2.3.4.5", "1.2.3.256", "1.2.3.-1", "1.2.3.0004", "1.2.3.4\n"]
    )
    assert evaluate(addresses.parse_dotted_address, expected) == expected


def test_ratios_round_half_up(spark):
    pairs = spark.range(121).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for denominator, numerator, ratio in pairs.selectExpr(
        "*", amounts.rounded_ratio("part", "whole")
    ).collect():
        exact = Decimal(numerator) / denominator if denominator else Decimal(0)
        assert ratio == float(exact.quantize(Decimal("0.1"), ROUND_HALF_UP))
