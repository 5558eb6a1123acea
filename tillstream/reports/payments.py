"""Payment aggregates. Refunds are negative payments, and null phones form their own group."""

from pyspark.sql import DataFrame

from tillstream.frames import alias_expressions, project, summarize
from tillstream.functions.amounts import as_total, mean, total
from tillstream.functions.times import utc_date
from tillstream.operators.decode import filter_timestamped_payments


def compute_daily_totals(payments: DataFrame) -> DataFrame:
    """Return the total amount paid per day."""
    return summarize(payments, "day", amount=total("money"))


def compute_monthly_average(payments: DataFrame) -> DataFrame:
    """Return the average payment and payment count per month and phone."""
    return summarize(
        payments, "month", "phone", avg_money=mean("money"), cnt="count(*)"
    )


def compute_month_to_date(payments: DataFrame) -> DataFrame:
    """Return daily, month-to-date and rolling seven-day totals of payments with a valid timestamp."""
    daily_totals = summarize(
        filter_timestamped_payments(payments),
        f"{utc_date('paid_at')} AS day",
        payments="count(*)",
        amount=total("money"),
    )
    rolling_totals = summarize(
        project(daily_totals, "*", age="explode(sequence(0, 6))"),
        "date_add(day, age) AS day",
        payments="max(if(age = 0, payments, NULL))",
        amount=total("amount", where="age = 0"),
        last_7_days=total("amount"),
    ).filter("payments IS NOT NULL")
    mtd_expr = as_total(
        "sum(amount) OVER (PARTITION BY trunc(day, 'MONTH') ORDER BY day)"
    )
    return project(
        rolling_totals,
        "day",
        "payments",
        "amount",
        f"{mtd_expr} AS month_to_date",
        "last_7_days",
    )


def get_top_phones(payments: DataFrame, places: int = 100) -> DataFrame:
    """Return each month's top phones by amount paid, with their share of the total for all phones.

    The monthly total is an extra row with a null phone, ranked at place 0. This lets Spark apply
    the rank limit within each task before the shuffle and scan the feed only once.
    """
    monthly_totals = (
        payments.filter("phone IS NOT NULL")
        .groupingSets([["month", "phone"], ["month"]], "month", "phone")
        .agg(*alias_expressions(payments="count(*)", amount=total("money")))
    )
    rank_window = "PARTITION BY month ORDER BY phone IS NOT NULL, amount DESC, phone"
    top_rows = project(
        monthly_totals, "*", row=f"row_number() OVER ({rank_window})"
    ).filter(f"row <= {places + 1}")
    month_amount = "max(if(phone IS NULL, amount, NULL)) OVER (PARTITION BY month)"
    return project(
        top_rows,
        "month",
        "phone",
        "row - 1 AS place",
        "payments",
        "amount",
        share=f"try_divide(double(amount), double({month_amount}))",
    ).filter("place > 0")
