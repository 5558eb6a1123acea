"""Tests comparing refund matching with a reference implementation that uses one stack per phone and amount."""

import random
from collections import defaultdict
from datetime import timedelta

from tests.builders import NOON, make_payment, records, collect_sorted_rows
from tillstream.operators.decode import decode_payments
from tillstream.reports.refunds import match_refunds


def test_refund_matches_latest_unmatched_payment(spark):
    rng = random.Random(1)
    phones = ["busy"] * 6 + ["", "7", None]
    amounts = [5, 5, -5, -5, 8, -8, -8, 0]
    events = [
        (rng.randrange(200), seq, rng.choice(phones), rng.choice(amounts))
        for seq in range(1500)
    ]
    stacks = defaultdict(list)
    expected = [(1501, None, None)]
    for second, seq, phone, amount in sorted(events):
        stack = stacks[phone, abs(amount)]
        if amount > 0 and phone is not None:
            stack.append((seq, second))
        elif amount < 0 and stack:
            payment_seq, payment_second = stack.pop()
            expected.append((seq, payment_seq, second - payment_second))
        elif amount < 0:
            expected.append((seq, None, None))

    payloads = [
        make_payment(amount, phone, f"{NOON + timedelta(seconds=second):%F %T}")
        for second, _, phone, amount in events
    ]
    payloads += [make_payment(amount, "busy", "2024/03/05") for amount in (5, -5)]
    result_df = match_refunds(decode_payments(records(spark, payloads)))
    assert collect_sorted_rows(
        result_df, "seq", "payment_seq", "gap_seconds"
    ) == sorted(expected)
