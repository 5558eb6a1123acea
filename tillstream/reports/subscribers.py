"""Subscriber payment behaviour over time.

A single reseller's phone can account for a large share of the feed. To limit skew, each report
pre-aggregates a phone's payments by second, day or month before sorting by phone.
"""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.functions.amounts import as_total, total
from tillstream.functions.times import DAY, HOUR, MINUTE, bucket_number, utc_date
from tillstream.operators.decode import filter_timestamped_payments


def filter_with_phone_and_timestamp(payments: DataFrame) -> DataFrame:
    """Return payments with a non-null phone and a valid timestamp."""
    return filter_timestamped_payments(payments).filter("phone IS NOT NULL")


def build_payment_profile(payments: DataFrame) -> DataFrame:
    """Return each phone's recency, frequency, spend, and exact median and maximum gap between payments."""
    phone_days = project(
        _aggregate_by_phone_day(filter_with_phone_and_timestamp(payments)),
        "*",
        pause="first_second - lag(last_second) OVER (PARTITION BY phone ORDER BY first_second)",
    )
    # Each daily row is exploded per gap length. Sum its totals only at copy 0 to avoid double counting.
    gaps = phone_days.selectExpr(
        "* EXCEPT (gap_counts)",
        """posexplode(array_prepend(
            gap_counts, named_struct('seconds', pause, 'times', if(pause IS NULL, 0L, 1L))
        )) AS (copy, gap)""",
    )
    cumulative = project(
        gaps,
        "*",
        no_longer="sum(gap.times) OVER (PARTITION BY phone ORDER BY gap.seconds)",
        all_gaps="""sum(gap.times) OVER (PARTITION BY phone ORDER BY gap.seconds
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)""",
    )
    lower_median = "min(if(2 * no_longer >= all_gaps, gap.seconds, NULL))"
    upper_median = "min(if(2 * no_longer > all_gaps, gap.seconds, NULL))"
    return summarize(
        cumulative,
        "phone",
        payments="sum(if(copy = 0, payments, 0))",
        amount=total("amount", where="copy = 0"),
        first_paid_at="timestamp_seconds(min(first_second))",
        last_paid_at="timestamp_seconds(max(last_second))",
        last_money="max_by(last_money, last_second)",
        median_gap_seconds=f"({lower_median} + {upper_median}) / 2",
        longest_gap_seconds="max(if(gap.times > 0, gap.seconds, NULL))",
    )


def _aggregate_by_phone_day(payments: DataFrame) -> DataFrame:
    """Aggregate payments by phone and day, with a histogram of intraday gaps in ``gap_counts``.

    The histogram is bounded: a day's 86,400 seconds allow at most 415 distinct gap lengths.
    """
    phone_days = summarize(
        payments,
        "phone",
        f"{bucket_number('paid_at', DAY)} AS day",
        payments="count(*)",
        amount=total("money"),
        last_money="max_by(money, struct(paid_at, seq))",
        moments="sort_array(collect_set(unix_seconds(paid_at)))",
    )
    gaps_expr = "sort_array(transform(slice(moments, 2, size(moments)), (t, i) -> t - moments[i]))"
    # Equal gaps are adjacent after sorting; ``ends`` holds the last index of each run.
    run_ends_expr = "array_compact(transform(gaps, (gap, i) -> if(gap <=> get(gaps, i + 1), NULL, i)))"
    with_gaps = project(
        project(phone_days, "*", gaps=gaps_expr), "*", ends=run_ends_expr
    )
    return project(
        with_gaps,
        "phone",
        "payments",
        "amount",
        "last_money",
        first_second="element_at(moments, 1)",
        last_second="element_at(moments, -1)",
        gap_counts="""array_prepend(
            transform(ends, (last, i) -> named_struct(
                'seconds', gaps[last], 'times', bigint(last - coalesce(get(ends, i - 1), -1))
            )),
            named_struct('seconds', 0L, 'times', payments - size(moments))
        )""",
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Return monthly active phones, retention and amount paid for each first-payment-month cohort."""
    phone_months = summarize(
        filter_with_phone_and_timestamp(payments),
        "phone",
        f"trunc({utc_date('paid_at')}, 'MONTH') AS month",
        amount=total("money"),
    )
    cohorts = summarize(
        project(phone_months, "*", joined="min(month) OVER (PARTITION BY phone)"),
        "joined",
        "12 * (year(month) - year(joined)) + month(month) - month(joined) AS months_since",
        active_phones="count(*)",
        amount=total("amount"),
    )
    cohort_size = "max(active_phones) OVER (PARTITION BY joined)"
    return project(
        cohorts,
        "substr(string(joined), 1, 7) AS cohort",
        "months_since",
        "active_phones",
        cohort_phones=cohort_size,
        retention=f"active_phones / {cohort_size}",
        amount="amount",
    )


def detect_payment_bursts(
    payments: DataFrame, min_payments: int = 4, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return the timestamps at which a phone has at least ``min_payments`` payments in the trailing window.

    Each phone's history is sorted in multi-hour buckets that overlap the previous bucket by one window.
    Rolling sums are differences of cumulative sums, so their cost does not depend on window density.
    """
    bucket_seconds = max(6 * HOUR, window_seconds)
    by_second = summarize(
        filter_with_phone_and_timestamp(payments),
        "phone",
        "unix_seconds(paid_at) AS moment",
        payments="count(*)",
        amount=total("money"),
    )
    source_bucket = f"floor(moment / {bucket_seconds})"
    last_bucket = f"floor((moment + {window_seconds}) / {bucket_seconds})"
    bucketed = project(
        by_second, "*", stretch=f"explode(sequence({source_bucket}, {last_bucket}))"
    )
    cumulative_window = "PARTITION BY phone, stretch ORDER BY moment"
    expired_window = f"{cumulative_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {window_seconds + 1} PRECEDING"

    def rolling_sum_expr(column: str) -> str:
        return f"sum({column}) OVER ({cumulative_window}) - coalesce(sum({column}) OVER ({expired_window}), 0)"

    rolling_totals = project(
        bucketed,
        "phone",
        is_copy=f"stretch != {source_bucket}",
        paid_at="timestamp_seconds(moment)",
        payments=rolling_sum_expr("payments"),
        amount=as_total(rolling_sum_expr("amount")),
    )
    return rolling_totals.filter(f"NOT is_copy AND payments >= {min_payments}").drop(
        "is_copy"
    )
