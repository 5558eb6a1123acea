"""Convert raw documents to token records: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
See the individual operators for how null, empty and duplicate rows are handled. Empty input produces
empty output at every stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.decontamination import decontaminate
from tillstream.llm.mixing import mix_sources
from tillstream.llm.near_dedup import drop_near_duplicates
from tillstream.llm.quality import drop_low_quality
from tillstream.llm.queries import (
    MIN_QUALITY,
    MIXTURE,
    export_tokens,
    train_quality_model,
    read_table,
)
from tillstream.session import build_session
from tillstream.storage import ScratchScope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs,
        train_quality_model(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their ID."""
    return mix_sources(docs, MIXTURE)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write one token record per row and return its location, length and checksum, read back from the files."""
    return export_tokens(docs, output)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_records", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Records are written to ``output`` if given, otherwise to scratch storage kept until the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ScratchScope() as pipeline_scope:
        for stage_index, (_, stage) in enumerate(STAGES[:-1]):
            with ScratchScope() as stage_scope:
                previous_docs, docs = docs, stage_scope.export(
                    stage(spark, docs, sf_dir)
                )
            if stage_index:
                pipeline_scope.release(previous_docs)
        return encode(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into token records."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder for the records and their index")
    arguments = parser.parse_args()
    written = run(build_session("corpus pipeline"), arguments.corpus, arguments.output)
    written.selectExpr("count(*) AS records", "sum(n_tokens) AS tokens").show()
