"""Queries that run each operator with its production settings on a corpus directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as ``<table>.parquet``.
"""

import os
import zlib
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.decontamination import detect_contamination
from tillstream.llm.documents import WHITESPACE_PATTERN
from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.html_extraction import extract_main_text, fit_token_weights
from tillstream.llm.language_id import fit_language_model, identify_languages
from tillstream.llm.line_dedup import remove_repeated_lines
from tillstream.llm.mixing import Mixture, plan_source_mix
from tillstream.llm.near_dedup import find_near_duplicates
from tillstream.llm.quality import (
    QualityModel,
    fit_quality_model,
    join_quality_labels,
    score_quality,
)
from tillstream.llm.substring_dedup import remove_repeated_passages
from tillstream.llm.token_records import write_token_records
from tillstream.storage import allocate_scratch_path

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_copies=2)
MIN_QUALITY = 0.3
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Hold out 20% of the documents from all training so they can be used to evaluate model accuracy.
HOLDOUT_FILTER = "(crc32(CAST(doc_id AS STRING)) % 5 <=> 0)"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return a query's naive DuckDB SQL implementation, used to validate results on small datasets."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    languages = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {HOLDOUT_FILTER}"))
    )
    return languages.selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "* EXCEPT (doc_id)"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).selectExpr(
        "*", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words; return per-document word counts and a hash of the remaining words."""
    normalized_text_expr = f"trim(regexp_replace(text, {WHITESPACE_PATTERN}, ' '))"
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words to sample from each document under ``MIXTURE``."""
    return plan_source_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and return checksums of the written data."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_FILTER} AS held_out",
        "score",
        f"CAST(score >= {MIN_QUALITY}D AS INT) AS predicted",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occurred earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the labelled documents, excluding the holdout set."""
    return fit_quality_model(
        join_quality_labels(docs, labels.filter(f"NOT {HOLDOUT_FILTER}"))
    )


def export_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records, read them back and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the token ids as little-endian uint32. If ``path`` is omitted, the output
    goes to scratch storage that lasts until the application ends. ``tokenizer_dir`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    path = path or allocate_scratch_path(docs.sparkSession, "tokens")
    records = write_token_records(
        docs, path, tokenizer_path, EOS_TOKEN_ID, by_word=True
    )
    return records.map(
        lambda ids: (len(ids), zlib.crc32(ids.astype("<u4"))),
        "n_tokens bigint, ids_crc32 bigint",
    )
