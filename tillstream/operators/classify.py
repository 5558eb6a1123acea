"""Classify gateway messages to build the base table for the recharge reports."""

from pyspark.sql import DataFrame

from tillstream.frames import project
from tillstream.functions.times import HOUR, bucket_start, utc_date
from tillstream.operators.decode import IS_RECHARGE, IS_SUCCESS, decode_recharges


def classify_messages(decoded_df: DataFrame) -> DataFrame:
    """Add time buckets, outcome flags and ``fee`` (0 unless successful) to decoded gateway messages.

    ``failed`` is 1 for everything except a successful recharge, including other services' messages.
    Their province code is blanked, so reports that filter on it count only failed recharges.
    """
    return project(
        decoded_df,
        "* EXCEPT (province_code)",
        minute="substr(request_id, 1, 12)",
        hour=bucket_start("request_minute", HOUR),
        day=utc_date("request_minute"),
        is_order=f"if({IS_RECHARGE}, 1, 0)",
        success=f"if({IS_SUCCESS}, 1, 0)",
        failed=f"if({IS_SUCCESS}, 0, 1)",
        fee=f"if({IS_SUCCESS}, charge_fee, 0)",
        province_code=f"if({IS_RECHARGE}, province_code, '')",
    )


def parse_gateway_messages(records: DataFrame) -> DataFrame:
    """Decode and classify raw gateway records, dropping invalid ones."""
    return classify_messages(decode_recharges(records))


def filter_recharges(messages: DataFrame) -> DataFrame:
    """Return the classified messages that report a recharge outcome."""
    return messages.filter("is_order = 1")


def filter_recharges_with_province(messages: DataFrame) -> DataFrame:
    """Return recharges with a non-empty province code, including unknown codes."""
    return messages.filter("province_code != ''")
