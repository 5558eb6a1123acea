"""Backfill a topic from stored log files."""

from pyspark.sql import SparkSession

from tillstream.sources.topics import Topic


def backfill(spark: SparkSession, log_path: str, topic: Topic) -> None:
    """Publish every line of the text files at ``log_path`` to ``topic``, unchanged and without a key.

    Nothing is parsed or shuffled: each task publishes its own input split. Unlike the other
    jobs, this one is not idempotent: rerunning it publishes every line again. A byte order mark
    at the start of a file is stripped.
    """
    topic.publish(spark.read.text(log_path).toDF("payload"))
