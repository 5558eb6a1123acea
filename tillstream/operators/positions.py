"""Consumer positions: the next offset (``seq``) to read for each topic and partition."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstream.frames import any_of, summarize

MAX_PARTITIONS = 10_000


def get_topic_positions(positions: DataFrame, topic: str) -> dict[int, int]:
    """Return a topic's ``next_seq`` by partition from a (topic, partition_no, next_seq) table."""
    topic_positions_df = summarize(
        positions.filter(positions.topic == topic),
        "partition_no",
        next_seq="max(next_seq)",
    )
    offsets = dict(sorted(topic_positions_df.take(MAX_PARTITIONS + 1)))
    if len(offsets) > MAX_PARTITIONS:
        raise ValueError(
            f"the topic {topic} has positions for more than {MAX_PARTITIONS} partitions"
        )
    return offsets


def unconsumed_predicate(start_offsets: Mapping[int, int]) -> str:
    """Return SQL matching records at or after their partition's offset, or in a partition without one.

    The predicate compares against literals, so Parquet scans can use statistics to skip consumed data.
    """
    if not start_offsets:
        return "true"
    partition_predicates = [
        f"partition_no = {partition} AND seq >= {seq}"
        for partition, seq in start_offsets.items()
    ]
    return any_of(
        [
            f"partition_no NOT IN ({', '.join(map(str, start_offsets))})",
            *partition_predicates,
        ]
    )


def filter_unconsumed(
    feeds: Mapping[str, DataFrame], positions: DataFrame
) -> dict[str, DataFrame]:
    """Return each feed's records at or after its positions. Partitions without one are kept in full."""
    return {
        feed: df.filter(unconsumed_predicate(get_topic_positions(positions, feed)))
        for feed, df in feeds.items()
    }


def filter_consumed(
    feeds: Mapping[str, DataFrame], positions: DataFrame
) -> dict[str, DataFrame]:
    """Return each feed's consumed records, the complement of ``filter_unconsumed``."""
    return {
        feed: df.filter(
            f"NOT {unconsumed_predicate(get_topic_positions(positions, feed))}"
        )
        for feed, df in feeds.items()
    }
