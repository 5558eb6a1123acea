"""Match each refund with the payment that it reverses."""

from pyspark.sql import DataFrame

from tillstream.frames import project
from tillstream.operators.prefix_sums import with_prefix_sums
from tillstream.operators.skew import salted_join
from tillstream.storage import ScratchScope, materialize


def match_refunds(payments: DataFrame) -> DataFrame:
    """Match each refund to the latest earlier unrefunded payment with the same phone and amount.

    ``payment_seq`` and ``gap_seconds`` are null if there is no match, or the phone or timestamp is null.

    Matching is LIFO, as in bracket matching: a refund matches the previous record at the same stack depth. Depths
    and positions come from range-partitioned prefix sums, so even a heavily skewed phone is spread across tasks.
    """
    with ScratchScope() as scratch:
        records = materialize(
            project(payments, "seq", "phone", "paid_at", "money", amount="abs(money)")
        )
        refunds = records.filter("money < 0")
        timestamped = records.filter("paid_at IS NOT NULL")
        candidates = salted_join(
            timestamped,
            refunds.select("phone", "amount").distinct(),
            ["phone", "amount"],
            "semi",
        )
        cumulative = with_prefix_sums(
            candidates,
            ["phone", "amount", "paid_at", "seq"],
            open="IF(money > 0, 1, -1)",
        )
        with_depth = materialize(
            project(
                cumulative,
                "*",
                stack="struct(phone, amount, open + int(money > 0) AS depth)",
            )
        )
        indexed = with_prefix_sums(with_depth, ["stack", "paid_at", "seq"], place="1")
        shifted_payments = project(
            indexed.filter("money > 0"),
            "stack",
            place="place + 1",
            payment="struct(seq, paid_at)",
        )
        matches = (
            indexed.filter("money < 0")
            .join(shifted_payments, ["stack", "place"])
            .select("seq", "payment")
        )
        report = project(
            refunds.join(matches, "seq", "left"),
            *("seq", "phone", "paid_at", "money"),
            payment_seq="payment.seq",
            gap_seconds="unix_seconds(paid_at) - unix_seconds(payment.paid_at)",
        )
        return scratch.export(report)
