import random
from os.path import commonprefix

import pytest

from tests.llm.corpora import make_documents_df, text, collect_sorted_rows
from tillstream.llm.line_dedup import remove_repeated_lines
from tillstream.llm.queries import repeated_line_removal
from tillstream.llm.suffix_array import build_suffix_array
from tillstream.storage import materialize


def brute_force_line_dedup(
    texts: list[str | None], min_lines: int, min_chars: int
) -> list[tuple]:
    seen_runs, expected = set(), []
    for doc_id, content in enumerate(texts):
        lines, removed_positions = content.split("\n") if content else [], set()
        for start in range(len(lines)):
            for stop in range(start + min_lines, len(lines) + 1):
                run = "\n".join(lines[start:stop]) + "\n"
                if len(run) >= min_chars and run in seen_runs:
                    removed_positions.update(range(start, stop))
                seen_runs.add(run)
        remaining_lines = [
            line
            for position, line in enumerate(lines)
            if position not in removed_positions
        ]
        expected.append(
            (doc_id, "\n".join(remaining_lines), len(lines), len(removed_positions))
        )
    return expected


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    rng = random.Random(1)
    sequences = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(40)]
    sequences += [
        "a" * 30,
        "a" * 30,
        "ab" * 12,
        *sequences[:3],
        sequences[3][:-1],
        "b" + sequences[4],
    ]
    rows = [
        (key, position, value, 1)
        for key, sequence in enumerate(sequences)
        for position, value in enumerate(sequence)
    ]
    elements_df = materialize(
        spark.createDataFrame(
            rows, "doc_key bigint, position int, value string, weight int"
        )
    )
    suffix_rows = build_suffix_array(elements_df).sort("rank").collect()
    suffixes = [sequences[row.doc_key][row.position :] for row in suffix_rows]
    assert [row.rank for row in suffix_rows] == list(range(len(rows)))
    assert suffixes == sorted(sequences[key][position:] for key, position, *_ in rows)
    assert [row.lcp for row in suffix_rows] == [
        len(commonprefix(pair)) for pair in zip(["", *suffixes], suffixes)
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(1, 20), (4, 0)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    common_lines = [
        "",
        "",
        "",
        "}",
        "end",
        "end\r",
        "ünï çödé",
        "a line that is long enough alone",
    ]

    def generate_line() -> str:
        return (
            rng.choice(common_lines) if rng.random() < 0.9 else f"unique {rng.random()}"
        )

    texts = [
        None,
        "",
        "\n",
        *(
            "\n".join(generate_line() for _ in range(rng.randint(1, 14)))
            for _ in range(150)
        ),
    ]
    result_df = remove_repeated_lines(
        make_documents_df(spark, enumerate(texts + texts[:9])), min_lines, min_chars
    )
    assert collect_sorted_rows(result_df.drop("runs")) == brute_force_line_dedup(
        texts + texts[:9], min_lines, min_chars
    )


def test_removes_short_repeated_lines_and_preserves_paragraph_breaks(spark, tmp_path):
    # The ad text is synthetic.
    first_text = "one\nAdvertisement\ntwo\n\nRead more\n\nthree\n \t\nfour\n}\né"
    expected_by_input = {
        first_text: first_text,
        "five\nAdvertisement\nsix\n\nseven\n \t\neight": "five\nsix\n\nseven\n \t\neight",
        "nine\n\nRead more\n\nten\né\neleven\n}": "nine\nten\neleven",
        "x\ntwelve\nx": "x\ntwelve",
    }
    make_documents_df(spark, enumerate(expected_by_input)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        repeated_line_removal(spark, str(tmp_path)), "doc_id", "text"
    ) == list(enumerate(expected_by_input.values()))


def test_reports_maximal_runs_for_edge_case_rows_and_very_long_texts(spark):
    block = "\n".join(text(seed, 5) for seed in range(6))
    unique_lines = "\n".join([text(9, 100_000), *map(str, range(20_000))])
    rows = [
        (None, block),
        (1, block),
        (1, block),
        (2, f"top\n{block}\n{unique_lines}\n{block}"),
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(make_documents_df(spark, rows))
    ) == [
        (1, "", 6, 6, [(0, 6)]),
        (1, block, 6, 0, []),
        (2, f"top\n{unique_lines}", 20_014, 12, [(1, 7), (20_008, 20_014)]),
        (None, "", 6, 6, [(0, 6)]),
    ]
