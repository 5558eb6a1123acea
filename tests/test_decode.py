"""Tests for the decoders. The corrupted messages are synthetic test data."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    NOON,
    make_order,
    make_payment,
    make_recharge,
    records,
    collect_sorted_rows,
)
from tillstream.operators import decode


def get_rejection_reasons(spark, validator, payloads) -> dict:
    return dict(
        collect_sorted_rows(validator(records(spark, payloads)), "payload", "reason")
    )


def test_gateway_message_is_rejected_with_first_validation_error(spark):
    expected = {
        None: "bad_json",
        make_recharge()[:-1]: "bad_json",
        make_recharge() + " trailing": "bad_json",
        make_recharge() + make_recharge(): "bad_json",
        make_recharge() + ",0]}": "bad_json",
        f"[{make_recharge()}]": "bad_json",
        make_recharge().replace('"', "'"): "bad_json",
        make_recharge(fee=float("nan")): "bad_json",
        "{}": "no_service",
        make_recharge().replace("serviceName", "servicename"): "no_service",
        json.dumps({"relay": json.loads(make_recharge())}): "no_service",
        make_recharge(request="201913300800", result=None): "bad_time",
        make_recharge(result=None, code=None): "no_result",
        make_recharge(fee="N/A", code=None): "bad_amount",
        make_recharge(code=None): "no_province",
        make_recharge(result="9999", fee="N/A"): None,
        make_recharge(serviceName="", result=None, code=None): None,
        make_recharge(code="", _malformed="x"): None,
        f" {make_recharge(detail={'note': '}'})}\n": None,
    }
    assert get_rejection_reasons(spark, decode.check_recharges, expected) == expected


def test_validation_of_corrupted_json_matches_strict_parser(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(3)
    payloads = set()
    for _ in range(3000):
        text = rng.choice(
            ['{"a":1}', '{"date":"x","b":{"c":[1.5,null,"}"]},"money":-2e1}']
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ \t0e-'])
                + text[pos + rng.randint(0, 1) :]
            )
        payloads.add(text)
    reasons = get_rejection_reasons(spark, decode.check_payments, payloads)
    assert {text for text in payloads if reasons[text] != "bad_json"} == set(
        filter(is_json_object, payloads)
    )


def test_gateway_fields_preserve_raw_text(spark):
    payload = make_recharge(
        result=0, fee=" 2.50 ", code="041 ", request=202403051200007
    )
    decoded = decode.decode_recharges(
        records(spark, [payload.replace("Req", "\\u0052eq")])
    )
    assert collect_sorted_rows(decoded, *decode.RECHARGE_COLUMNS) == [
        (
            "reChargeNotifyReq",
            "0",
            Decimal("2.5"),
            "041 ",
            "202403051200007",
            None,
            NOON,
        )
    ]


def test_unquoted_amounts_preserve_precision(spark):
    expected = {
        "12345678901234.56785": "12345678901234.5679",
        "0.000049999999999999999999": "0",
        "9999999.99994999999999": "9999999.9999",
        "1e2": "100",
        "1.23456789012345678e13": "12345678901234.5678",
        "9.99999999999999999e13": "99999999999999.9999",
        '12345678901234.5678, "voucher": {"a": 1, "a": 2}': "12345678901234.5678",
    }
    payloads = [f'{{"date": "2024-03-05", "money": {text}}}' for text in expected]
    decoded = collect_sorted_rows(
        decode.decode_payments(records(spark, payloads)), "seq", "money"
    )
    assert [money for _, money in decoded] == [
        Decimal(text) for text in expected.values()
    ]


def test_unquoted_numbers_in_string_fields_preserve_formatting(spark):
    literals = ["13800138000.0", "1.50", "1e2", "-0"]
    field_names = ["phoneNum", "phone\\u004eum"]
    payloads = [
        f'{{"date": "2024-03-05", "money": 1, "{name}" : {text} }}'
        for name in field_names
        for text in literals
    ]
    decoded = collect_sorted_rows(
        decode.decode_payments(records(spark, payloads)), "seq", "phone"
    )
    assert [phone for _, phone in decoded] == literals * 2
    message = decode.decode_recharges(
        records(spark, [make_recharge(request=202403051200.5, code='"chargefee":1.0,')])
    )
    assert collect_sorted_rows(message, "request_id", "province_code") == [
        ("202403051200.5", '"chargefee":1.0,')
    ]


def test_payment_requires_amount_and_date_of_at_least_ten_characters(spark):
    expected = {
        "42": "bad_json",
        make_payment(money=None, date=None): "bad_amount",
        make_payment(money=True): "bad_amount",
        make_payment(date="2024-03-5"): "bad_date",
        make_payment(date="2024年3月5日"): "bad_date",
        make_payment(date="not a date", phone=None): None,
    }
    assert get_rejection_reasons(spark, decode.check_payments, expected) == expected


def test_order_lines_use_single_space_delimiter(spark):
    expected = {
        None: "too_few_fields",
        make_order(fee="   "): "too_few_fields",
        make_order().replace(" ", "\t", 1): "too_few_fields",
        " " + make_order(): "bad_ip",
        make_order(ip="1.2.3", fee="x"): "bad_ip",
        make_order(fee="  5"): "bad_amount",
        make_order(fee="5 gift wrap"): None,
        make_order(buyer="", kind="", product=""): None,
    }
    assert get_rejection_reasons(spark, decode.check_orders, expected) == expected


@pytest.mark.parametrize(
    ("decoder", "good"),
    [
        (decode.decode_recharges, make_recharge()),
        (decode.decode_payments, make_payment()),
        (decode.decode_orders, make_order()),
    ],
)
def test_invalid_record_raises_in_fail_mode(spark, decoder, good):
    assert decoder(records(spark, [good]), on_error="fail").count() == 1
    with pytest.raises(PySparkException, match="invalid record"):
        decoder(records(spark, [good, "junk"]), on_error="fail").filter(
            "seq = 0"
        ).count()
