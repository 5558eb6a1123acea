"""Parse the raw ``payload`` of each feed into typed, validated columns.

The ``check_`` functions keep every record and add the decoded columns and a ``reason``, which is
null for valid records and otherwise names the first validation error. The ``decode_`` functions
return only valid records. All support batch and streaming DataFrames and pass other columns through.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame

from tillstream.frames import compute_once, project, union_all
from tillstream.functions.addresses import parse_dotted_address
from tillstream.functions.amounts import parse_amount
from tillstream.functions.json_objects import is_single_object, parse_object
from tillstream.functions.times import parse_leading_minute, parse_spaced_time

OnError = Literal["skip", "fail"]

# Predicates on the recharge gateway's service names and success code.
IS_RECHARGE = "service_name = 'reChargeNotifyReq'"
IS_SUBMIT = "service_name = 'topupSubmitReq'"
IS_SUCCESS = f"({IS_RECHARGE} AND result_code = '0000')"

# Field names as the producers spell them.
RECHARGE_FIELDS = (
    "serviceName",
    "bussinessRst",
    "chargefee",
    "provinceCode",
    "requestId",
    "receiveNotifyTime",
)
PAYMENT_FIELDS = ("date", "phoneNum", "money")

RECHARGE_COLUMNS = (
    "service_name",
    "result_code",
    "charge_fee",
    "province_code",
    "request_id",
    "notify_time",
    "request_minute",
)
PAYMENT_COLUMNS = ("phone", "money", "day", "month", "paid_at")
ORDER_COLUMNS = ("buyer", "ip", "ip_num", "kind", "product", "fee")


def check_recharges(records: DataFrame) -> DataFrame:
    """Decode gateway messages into ``RECHARGE_COLUMNS``.

    Every message requires a service name and a request id that starts with a valid minute timestamp.
    A recharge also requires a result code and a province code, plus an amount if it succeeded.
    """
    parsed_df = compute_once(records, message=parse_object("payload", *RECHARGE_FIELDS))
    typed_df = project(
        parsed_df,
        "* EXCEPT (message)",
        is_object=is_single_object("payload", "message"),
        service_name="message.serviceName",
        result_code="message.bussinessRst",
        charge_fee=parse_amount("message.chargefee"),
        province_code="message.provinceCode",
        request_id="message.requestId",
        notify_time="message.receiveNotifyTime",
        request_minute=parse_leading_minute("message.requestId"),
    )
    reason_expr = f"""CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN service_name IS NULL THEN 'no_service'
        WHEN request_minute IS NULL THEN 'bad_time'
        WHEN {IS_RECHARGE} AND result_code IS NULL THEN 'no_result'
        WHEN {IS_SUCCESS} AND charge_fee IS NULL THEN 'bad_amount'
        WHEN {IS_RECHARGE} AND province_code IS NULL THEN 'no_province'
    END"""
    return compute_once(typed_df, reason=reason_expr).drop("is_object")


def check_payments(records: DataFrame) -> DataFrame:
    """Decode payments into ``PAYMENT_COLUMNS``.

    ``day`` and ``month`` are prefixes of the raw date string, with no calendar validation;
    ``paid_at`` is set only if the date is a valid timestamp. The phone is optional.
    """
    parsed_df = compute_once(records, message=parse_object("payload", *PAYMENT_FIELDS))
    typed_df = project(
        parsed_df,
        "* EXCEPT (message)",
        is_object=is_single_object("payload", "message"),
        phone="message.phoneNum",
        money=parse_amount("message.money"),
        day="substr(message.date, 1, 10)",
        month="substr(message.date, 1, 7)",
        paid_at=parse_spaced_time("message.date"),
    )
    reason_expr = """CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN money IS NULL THEN 'bad_amount'
        WHEN day IS NULL OR length(day) < 10 THEN 'bad_date'
    END"""
    return compute_once(typed_df, reason=reason_expr).drop("is_object")


def check_orders(records: DataFrame) -> DataFrame:
    """Decode space-delimited ``buyer ip kind product fee`` lines into ``ORDER_COLUMNS``.

    Extra fields are ignored, and trailing empty fields don't count towards the number of fields.
    """
    parsed_df = compute_once(records, parts="split(payload, ' ', 6)")
    typed_df = project(
        parsed_df,
        "*",
        buyer="get(parts, 0)",
        ip="get(parts, 1)",
        ip_num=parse_dotted_address("get(parts, 1)"),
        kind="get(parts, 2)",
        product="get(parts, 3)",
        fee=parse_amount("get(parts, 4)"),
    )
    reason_expr = """CASE
        WHEN ip_num IS NOT NULL AND fee IS NOT NULL THEN NULL
        WHEN rtrim(concat_ws('', get(parts, 4), get(parts, 5))) = '' THEN 'too_few_fields'
        WHEN ip_num IS NULL THEN 'bad_ip'
        ELSE 'bad_amount'
    END"""
    return compute_once(typed_df, reason=reason_expr).drop("parts")


def valid(checked_df: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Return the valid records. With ``on_error='fail'``, any invalid record fails the query."""
    # The partition id also stops Spark from pushing down a later filter that could hide an invalid record.
    error_expr = "raise_error(concat('invalid record in partition ', spark_partition_id(), ': ', reason))"
    conditions = {
        "skip": "reason IS NULL",
        "fail": f"if(reason IS NULL, true, {error_expr})",
    }
    if on_error not in conditions:
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    return checked_df.filter(conditions[on_error]).drop("reason")


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return checked_df.filter("reason IS NOT NULL")


def decode_recharges(records: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Decode and return the valid gateway messages for all services."""
    return valid(check_recharges(records), on_error)


def decode_payments(records: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Decode and return the valid payments, including refunds."""
    return valid(check_payments(records), on_error)


def filter_timestamped_payments(payments: DataFrame) -> DataFrame:
    """Return decoded payments with a non-null ``paid_at``, without reparsing the timestamp."""
    return (
        compute_once(payments, is_timed="paid_at IS NOT NULL")
        .filter("is_timed")
        .drop("is_timed")
    )


def decode_orders(records: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Decode and return the valid shop orders."""
    return valid(check_orders(records), on_error)


_FEED_VALIDATORS_AND_AMOUNTS = {
    "recharge": (check_recharges, f"if({IS_SUCCESS}, charge_fee, 0)"),
    "payment": (check_payments, "money"),
    "order": (check_orders, "fee"),
}
FEEDS = tuple(_FEED_VALIDATORS_AND_AMOUNTS)


def validate_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Validate and union the raw records of several feeds, adding ``feed``, ``reason`` and ``worth``.

    ``worth`` is the amount a record contributes to its feed's total, or 0 if the record is invalid.
    """

    def validate_feed(feed: str, records: DataFrame) -> DataFrame:
        validator, amount_expr = _FEED_VALIDATORS_AND_AMOUNTS[feed]
        valid_amount_expr = f"if(reason IS NULL, {amount_expr}, 0)"
        return project(
            validator(records),
            *records.columns,
            "reason",
            feed=f"'{feed}'",
            worth=valid_amount_expr,
        )

    return union_all(validate_feed(feed, records) for feed, records in feeds.items())
