"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc_key original score size rank position copies copy kept keep_id words lines runs spans start bucket "
    "label item_id target name file n with.dot"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a (doc_id, text, ...) DataFrame with extra columns that collide with internal column names."""
    df = spark.createDataFrame(list(rows), f"doc_id bigint, text string {extra_schema}")
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Words from different seeds overlap only by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    """Return the output of ``generate_words`` as one space-separated line."""
    return " ".join(generate_words(seed, num_words))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sort_nulls_last(map(tuple, df.select(*columns or "*").collect()))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
