"""Recharge failure, outage, latency and reconciliation reports."""

from pyspark.sql import DataFrame

from tillstream.frames import compute_once, project, summarize
from tillstream.functions.amounts import total
from tillstream.functions.times import (
    HOUR,
    WEEK,
    bucket_number,
    parse_compact_time,
    utc_date,
)
from tillstream.operators.classify import (
    filter_recharges_with_province,
    filter_recharges,
)
from tillstream.operators.decode import IS_RECHARGE, IS_SUBMIT, IS_SUCCESS
from tillstream.operators.lookup import Lookup
from tillstream.operators.provinces import with_province_name
from tillstream.reports.recharge import aggregate_outcomes_by_code

MIN_ORDERS = 5


def high_failure_rate_predicate(min_orders: int = MIN_ORDERS) -> str:
    """Return a SQL predicate for groups with at least ``min_orders`` orders, half or more of which failed."""
    return f"orders >= {min_orders} AND 2 * fail_orders >= orders"


def summarize_failure_codes(messages: DataFrame, province_lookup: Lookup) -> DataFrame:
    """Return the failure count, share of province failures and failed amount per province and result code."""
    by_code = summarize(
        filter_recharges_with_province(messages).filter("failed = 1"),
        "province_code",
        "result_code",
        failures="count(*)",
        failed_fee=total("charge_fee"),
    )
    by_province = summarize(
        with_province_name(by_code, province_lookup),
        "province",
        "result_code",
        failures="sum(failures)",
        failed_fee=total("failed_fee"),
    )
    share_expr = "failures / sum(failures) OVER (PARTITION BY province) AS share"
    return project(
        by_province, "province", "result_code", "failures", share_expr, "failed_fee"
    )


def detect_outages(
    messages: DataFrame, province_lookup: Lookup, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return each province code's maximal runs of consecutive hours matching ``high_failure_rate_predicate``."""
    failing_hours = aggregate_outcomes_by_code(messages, "hour").filter(
        high_failure_rate_predicate(min_orders)
    )
    rank_expr = "row_number() OVER (PARTITION BY province_code ORDER BY hour)"
    outages = summarize(
        project(
            failing_hours, "*", episode=f"{bucket_number('hour', HOUR)} - {rank_expr}"
        ),
        "province_code",
        "episode",
        started_at="min(hour)",
        hours="int(count(*))",
        orders="sum(orders)",
        fail_orders="sum(fail_orders)",
    )
    return with_province_name(outages, province_lookup).select(
        "province_code", "province", "started_at", "hours", "orders", "fail_orders"
    )


def detect_failure_anomalies(
    messages: DataFrame, min_failures: int = 3, min_z_score: float = 3.09
) -> DataFrame:
    """Return the hours in which a province code's failure rate is well above its trailing-week baseline.

    ``z_score`` compares the failure count with a binomial distribution at the baseline rate; the
    default threshold is exceeded by chance once in a thousand hours. Hours are skipped if the
    baseline has no recharges, no failures or only failures.
    """
    baseline_window = f"""OVER (PARTITION BY province_code ORDER BY unix_seconds(hour)
        RANGE BETWEEN {WEEK} PRECEDING AND {HOUR} PRECEDING)"""
    with_baseline = project(
        aggregate_outcomes_by_code(messages, "hour"),
        "* EXCEPT (fee)",
        baseline_rate=f"sum(fail_orders) {baseline_window} / sum(orders) {baseline_window}",
    )
    z_score_expr = """try_divide(
        fail_orders - orders * baseline_rate, sqrt(orders * baseline_rate * (1 - baseline_rate)))"""
    scored = project(with_baseline, "*", z_score=z_score_expr)
    return scored.filter(f"fail_orders >= {min_failures} AND z_score > {min_z_score}")


def compute_notify_latency(messages: DataFrame, province_lookup: Lookup) -> DataFrame:
    """Compute request-to-notification latency in seconds per province and outcome.

    Recharges count as ``timed`` if both timestamps parse and the latency is non-negative. Percentiles are
    exact and come from a histogram of whole seconds, which avoids sorting or collecting a province's recharges.
    """
    requested_at = parse_compact_time("substr(request_id, 1, 14)")
    notified_at = parse_compact_time("notify_time")
    latencies = compute_once(
        with_province_name(filter_recharges(messages), province_lookup),
        wait=f"unix_seconds({notified_at}) - unix_seconds({requested_at})",
    )
    histogram = summarize(
        latencies,
        "province",
        "success = 1 AS succeeded",
        "if(wait >= 0, wait, NULL) AS latency",
        orders="count(*)",
        timed="count_if(wait >= 0)",
    )
    cumulative = project(
        histogram,
        "*",
        no_slower="sum(timed) OVER (PARTITION BY province, succeeded ORDER BY latency)",
        all_timed="sum(timed) OVER (PARTITION BY province, succeeded)",
    )
    percentile_aggs = {
        f"p{percentile}_seconds": f"min(if(100 * no_slower >= {percentile} * all_timed, latency, NULL))"
        for percentile in (50, 95, 99)
    }
    return summarize(
        cumulative,
        "province",
        "succeeded",
        orders="sum(orders)",
        timed="sum(timed)",
        mean_seconds="try_divide(double(sum(CAST(latency AS decimal(12)) * timed)), sum(timed))",
        **percentile_aggs,
    )


def reconcile_requests(decoded: DataFrame) -> DataFrame:
    """Reconcile submitted requests with counted recharges, grouped by request day and ``finding``.

    A request is 'unanswered' without a recharge, 'unsolicited' without a submit, and 'failed'
    without a success. It is 'counted_twice' with multiple successes, and has an 'amount_mismatch' if
    the successful fee differs from the highest valid submitted fee. All others are 'settled'.
    """
    requests = summarize(
        decoded.filter(f"{IS_SUBMIT} OR {IS_RECHARGE}"),
        "request_id",
        day=utc_date("max(request_minute)"),
        submits=f"count_if({IS_SUBMIT})",
        answers=f"count_if({IS_RECHARGE})",
        successes=f"count_if({IS_SUCCESS})",
        submitted=f"max(if({IS_SUBMIT}, charge_fee, NULL))",
        counted=total("charge_fee", where=IS_SUCCESS),
    )
    finding_expr = """CASE
        WHEN answers = 0 THEN 'unanswered'
        WHEN submits = 0 THEN 'unsolicited'
        WHEN successes = 0 THEN 'failed'
        WHEN successes > 1 THEN 'counted_twice'
        WHEN counted != submitted THEN 'amount_mismatch'
        ELSE 'settled'
    END AS finding"""
    fee_aggs = {"submitted_fee": total("submitted"), "counted_fee": total("counted")}
    return summarize(requests, "day", finding_expr, requests="count(*)", **fee_aggs)
