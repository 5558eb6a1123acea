"""Tests for the province dictionary, IP range rules and lookup joins."""

import random
from dataclasses import replace

import pytest

from tests.builders import make_lines_df, collect_sorted_rows, make_ip_rule
from tillstream.operators import ip_ranges
from tillstream.operators.lookup import BROADCAST_BYTES
from tillstream.operators.provinces import (
    load_dictionary,
    parse_dictionary,
    with_province_name,
)
from tillstream.sources.lines import read_lines


def test_dictionary_keeps_last_valid_line_per_code(spark):
    lines = [
        "41 Old",
        "041 Zero",
        "41 New extra",
        "41 ",
        "41  Gap",
        " 7 Shifted",
        "8\tTab",
        "",
    ]
    assert collect_sorted_rows(parse_dictionary(make_lines_df(spark, lines))) == [
        ("041", "Zero"),
        ("41", "New"),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(300)]
    (tmp_path / "lookup.txt").write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    assert collect_sorted_rows(read_lines(session, f"{tmp_path}/lookup.txt")) == list(
        enumerate(lines, start=1)
    )


def test_rejects_lookup_with_multiple_files(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("1 One")
    with pytest.raises(ValueError, match="one file"):
        read_lines(spark, str(tmp_path))


def test_rejected_rule_still_blocks_later_overlapping_rules(spark, caplog):
    distant_ip = 3 * ip_ranges.SORT_BLOCK_SIZE
    lines = [
        make_ip_rule(0, 10, "A"),
        make_ip_rule(10, distant_ip, "B"),
        make_ip_rule(distant_ip, distant_ip, "C"),
        make_ip_rule(0, 10, "A"),
        "header",
    ]
    rules = ip_ranges.load_rules(
        make_lines_df(
            spark, [*lines, make_ip_rule(distant_ip + 1, distant_ip + 1, "D")]
        )
    )
    assert collect_sorted_rows(rules.ranges, "province") == [("A",), ("D",)]
    assert collect_sorted_rows(rules.left_out)[-1] == (
        5,
        "malformed",
        "header",
        None,
        None,
    )
    assert "1 malformed, 3 overlapping" in caplog.text


@pytest.mark.parametrize(
    "size_bytes", [0, BROADCAST_BYTES + 1], ids=["broadcast", "salted"]
)
def test_ip_range_join_matches_linear_search(spark, size_bytes):
    rng = random.Random(5)
    starts = [rng.randrange(2**32 - 2**27) for _ in range(200)]
    ranges = sorted(
        (lo, n, lo + rng.randrange(2 ** rng.randint(1, 27)))
        for n, lo in enumerate(starts)
    )
    valid_ranges = [
        r
        for i, r in enumerate(ranges)
        if all(earlier[2] < r[0] for earlier in ranges[:i])
    ]
    ip_nums = sorted(
        {
            bound + offset
            for lo, _, hi in ranges
            for bound in (lo, hi)
            for offset in (-1, 0, 1)
        }
    )
    expected = [
        (ip, next((f"P{n}" for lo, n, hi in valid_ranges if lo <= ip <= hi), ""))
        for ip in ip_nums
    ]

    rules = ip_ranges.load_rules(
        make_lines_df(spark, [make_ip_rule(lo, hi, f"P{n}") for lo, n, hi in ranges])
    )
    rules = replace(rules, index=replace(rules.index, size_bytes=size_bytes))
    orders = spark.range(1).selectExpr(f"explode(array{tuple(ip_nums)}) AS ip_num")
    assert len(valid_ranges) < len(ranges)
    assert (
        collect_sorted_rows(ip_ranges.with_address_province(orders, rules)) == expected
    )


def test_large_lookup_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    small_lookup = load_dictionary(make_lines_df(session, ["1 One"]))
    facts_df = session.range(100).selectExpr("id", "string(id % 2) AS province_code")
    for dictionary in (
        small_lookup,
        replace(small_lookup, size_bytes=BROADCAST_BYTES + 1),
    ):
        enriched_df = with_province_name(facts_df, dictionary)
        plan = enriched_df._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == (dictionary is small_lookup)
        assert collect_sorted_rows(enriched_df.groupBy("province").count()) == [
            ("", 50),
            ("One", 50),
        ]
