"""Tests for the built-in queries and the pipeline on the test corpus, edge-case rows and empty tables."""

import html
import os
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import make_documents_df, text, collect_sorted_rows
from tillstream.llm import queries
from tillstream.llm.queries import read_table
from tillstream.storage import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
QUERIES_WITH_SQL = [
    queries.exact_duplicate_groups,
    queries.repeated_passage_removal,
    queries.benchmark_contamination,
]
QUERIES_WITHOUT_SQL = [
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.page_texts,
    queries.source_mix,
    queries.token_record_digests,
    queries.quality_scores,
    queries.repeated_line_removal,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_queries_match_reference_sql(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir),
        run_sql(medium_dir, queries.get_reference_sql(query.__name__)),
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_queries_run_without_package_installed_on_executors(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from tillstream.llm import queries
from tillstream.session import build_session
spark = build_session("elsewhere", {{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for query in queries.token_record_digests, queries.page_texts, queries.quality_scores:
    assert query(spark, {small_dir!r}).collect()
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )


def test_language_detection_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    count, accuracy = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang_pred = lang))")
        .first()
    )
    assert 150 < count < 250 and accuracy >= 0.98


def test_quality_classifier_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.quality_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        predictions_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.2


def test_page_texts_extracts_article_content(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, lines))

    pages = collect_sorted_rows(read_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, medium_dir)) == expected


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The all-caps texts are synthetic low-quality documents.
    clean = [(doc_id, text(doc_id, 80), "abc"[doc_id % 3]) for doc_id in range(60)]
    low_quality = [
        (doc_id, text(doc_id, 80).upper().replace(" ", "!! "), "a")
        for doc_id in range(60, 90)
    ]
    duplicates = [
        clean[0],
        (90, clean[1][1], None),
        (91, clean[2][1] + " and more", "b"),
    ]
    contaminated_row = (92, f"{text(92, 50)} {text(500, 15)} {text(93, 50)}", "c")
    null_id_row = (None, text(94, 20_000), None)
    blanks = [(95, None, "a"), (96, "", None)]
    docs = make_documents_df(
        spark,
        [*clean, *low_quality, *duplicates, contaminated_row, null_id_row, *blanks],
        ", source string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, rows in ("labels", [(n, int(n < 60)) for n in range(30, 80)]), (
        "benchmark",
        [(1, text(500, 15))],
    ):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    ids_by_stage, current_df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        current_df = materialize(stage(spark, current_df, str(tmp_path)))
        ids_by_stage[name] = Counter(
            row.doc_id
            for row in current_df.select("doc_id").collect()
            if row.doc_id not in (95, 96)
        )
    assert ids_by_stage["quality"] == Counter([*range(60), None, 0, 90, 91, 92])
    assert ids_by_stage["near_dedup"] == Counter([*range(60), None, 92])
    assert ids_by_stage["decontamination"] == Counter([*range(60), None])
    assert (
        set(ids_by_stage["mixing"]) <= set(ids_by_stage["decontamination"])
        and max(ids_by_stage["mixing"].values()) == 2
    )
    assert ids_by_stage["token_records"] == ids_by_stage["mixing"]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    ) == collect_sorted_rows(current_df)
