from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpora import make_documents_df, text, collect_sorted_rows
from tillstream.llm.documents import with_doc_key
from tillstream.llm.exact_dedup import chunk_documents, find_exact_duplicates
from tillstream.operators import lookup


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, content in enumerate(texts):
        groups[(content or "").encode().lower()].append(doc_id)
    return sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1], sha256(content).hexdigest())
        for content, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    "fingerprint_bits, room",
    [(64, lookup.BROADCAST_BYTES), (2, lookup.BROADCAST_BYTES), (2, 0)],
)
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, monkeypatch, fingerprint_bits, room
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", room)
    first, second = text(1, 300), text(2, 300)
    texts = [
        first,
        first.upper().replace("É", "é"),
        first.upper(),
        first + " ",
        first + second,
        second + first,
    ]
    texts += [
        None,
        "",
        " ",
        "É",
        "é",
        "A",
        "a",
        "x" * 5000,
        "x" * 5001,
        "X" * 5000,
        None,
        first + second,
    ]
    result_df = find_exact_duplicates(
        make_documents_df(spark, enumerate(texts)),
        chunk_bytes=64,
        fingerprint_bits=fingerprint_bits,
    )
    assert collect_sorted_rows(result_df) == brute_force_exact_dedup(texts)


def test_handles_very_long_texts_and_skewed_groups(spark):
    long_text = text(3, 300_000)
    texts = [
        long_text,
        long_text[:-1] + "!",
        long_text,
        *["the same"] * 500,
        *map(str, range(200)),
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, enumerate(texts)))
    ) == brute_force_exact_dedup(texts)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (None, "A"), (1, "b"), (None, "c")]
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 1, 1, True),
        (1, 1, 3, False),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]


def test_supports_string_ids(spark):
    docs = spark.createDataFrame(
        [("b", "same"), ("a", "Same")], "doc_id string, text string"
    )
    assert collect_sorted_rows(find_exact_duplicates(docs), "doc_id", "keep_id") == [
        ("a", "b"),
        ("b", "b"),
    ]


def test_insertion_changes_only_adjacent_chunks(spark):
    original = text(4, 3000)
    chunks_df = chunk_documents(
        with_doc_key(
            make_documents_df(spark, enumerate([original, "new start " + original]))
        ),
        256,
    )
    before, after = (
        [
            row.content
            for row in chunks_df.filter(f"doc_id = {n}").sort("position").collect()
        ]
        for n in (0, 1)
    )
    assert b"".join(before) == original.encode()
    assert len(before) > 40 and max(map(len, before)) <= 8 * 256
    assert len(set(after) - set(before)) <= 2
