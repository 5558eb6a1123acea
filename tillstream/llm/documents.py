"""Unique document keys and join helpers for cross-document operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize
from tillstream.storage import materialize

# Regular expressions, as SQL literals, matching a word and the ASCII whitespace between words.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
WHITESPACE_PATTERN = r"r'[\x20\x09-\x0D]+'"

MAX_BROADCAST_KEYS = 2_000_000
TEXT_EXPR = "coalesce(CAST(text AS STRING), '')"


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``text`` (never null) and ``original``, a struct of the input row.

    Keys are unique and follow ``doc_id`` order. Unique, non-null integer ids are used as keys directly.
    Otherwise the table is sorted and surrogate keys are generated once: null ids sort last, and
    duplicate ids are ordered deterministically by a hash of the row.
    """
    df = project(docs, "doc_id", text=TEXT_EXPR, original="struct(*)")
    if _has_unique_non_null_ids(df):
        return project(df, "*", doc_key="CAST(doc_id AS BIGINT)")
    sorted_df = df.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64(F.to_json("original"))
    )
    return materialize(project(sorted_df, "*", doc_key="monotonically_increasing_id()"))


def get_doc_id_type(docs: DataFrame) -> str:
    """Return the SQL type of ``doc_id``."""
    return docs.schema["doc_id"].dataType.simpleString()


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to ``annotations``, which must have at most one row per ``doc_key``.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(annotations.hint("shuffle_hash"), "doc_key", how)


def semi_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the keyed documents whose ``doc_key`` is in the materialized table ``doc_keys``."""
    return docs.join(_keys_with_join_hint(doc_keys), "doc_key", "semi")


def anti_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the original rows of documents whose ``doc_key`` is not in the materialized table ``doc_keys``."""
    return docs.join(_keys_with_join_hint(doc_keys), "doc_key", "anti").select(
        "original.*"
    )


def _keys_with_join_hint(doc_keys: DataFrame) -> DataFrame:
    """Hint a broadcast join for small key sets to avoid shuffling the texts, otherwise a shuffle hash join."""
    return doc_keys.select("doc_key").hint(
        "broadcast" if doc_keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def _has_unique_non_null_ids(df: DataFrame) -> bool:
    if get_doc_id_type(df) not in ("int", "bigint"):
        return False
    return (
        summarize(df, "doc_id", uses="count(*)")
        .filter("doc_id IS NULL OR uses > 1")
        .isEmpty()
    )
