"""Tests for skew mitigation, distributed prefix sums, and scratch table cleanup."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tillstream.frames import run_in_parallel, project
from tillstream.operators.prefix_sums import with_prefix_sums
from tillstream.operators.skew import salted_join, with_group_aggregates
from tillstream.storage import ScratchScope, materialize


@pytest.fixture
def wide(spark):
    """Return a session with eight shuffle partitions, and with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_skewed_df(session):
    """Build a 6000-row DataFrame in which half the rows have key 0."""
    return project(
        session.range(6000, numPartitions=8), "id", key="IF(id % 2 = 0, 0, id % 500)"
    )


def max_partition_size(df) -> int:
    return max(
        Counter(
            row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join_and_splits_hot_key(wide, how):
    skewed_df = make_skewed_df(wide)
    lookup_df = project(wide.range(400), key="id", name="string(id)")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max_partition_size(joined_df) < 2500


def test_group_aggregates_match_window_aggregates_and_split_hot_key(wide):
    result_df = with_group_aggregates(
        make_skewed_df(wide), ["key"], n="count(*)", last="max(id)"
    )
    expected_df = project(
        make_skewed_df(wide),
        "*",
        n="count(*) OVER (PARTITION BY key)",
        last="max(id) OVER (PARTITION BY key)",
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())
    assert max_partition_size(result_df) < 1000


def test_prefix_sums_accumulate_across_range_partitions(wide):
    result_df = with_prefix_sums(
        wide.range(1000).repartition(3), ["-id"], place="1", before="id"
    )
    descending_ids = range(999, -1, -1)
    expected = zip(descending_ids, range(1000), accumulate(descending_ids, initial=0))
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_scratch_scope_deletes_intermediate_tables_and_keeps_exported_result(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    with pytest.raises(ZeroDivisionError), ScratchScope():
        with ScratchScope() as inner_scope:
            [intermediate_df] = run_in_parallel(
                spark, [lambda: materialize(spark.range(3))]
            )
            result_df = inner_scope.export(intermediate_df.filter("id > 0"))
        assert (
            not get_first_input_file(intermediate_df).exists()
            and result_df.count() == 2
        )
        raise ZeroDivisionError
    assert not get_first_input_file(result_df).exists()
