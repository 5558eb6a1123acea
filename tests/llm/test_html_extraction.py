import random

import pytest

from tests.llm.corpora import text, collect_sorted_rows
from tillstream.llm.html_extraction import (
    find_best_region,
    extract_main_text,
    fit_token_weights,
    main_text,
)

FIRST = text(1, 60)
SECOND = text(2, 45)
NOISE = text(3, 8)
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
ARTICLE_HTML = f"<h1>A made-up headline</h1><p>{FIRST}</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"A made-up headline\n\n{FIRST}\n\n{SECOND}"


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 text", "2 luck")


@pytest.fixture(scope="module")
def weights(spark):
    return fit_token_weights(make_pages_df(spark, []))


def test_find_best_region_returns_maximum_subarray():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 15))]
        region_sums = [
            sum(scores[start:stop])
            for stop in range(len(scores) + 1)
            for start in range(stop + 1)
        ]
        assert sum(scores[find_best_region(scores)]) == max(region_sums)
    assert find_best_region([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    "html",
    [
        f"<header>{NOISE}</header><nav><ul>{MENU_HTML}</ul></nav><article>{ARTICLE_HTML}</article><footer>{NOISE}",
        f"<div><p>{text(4, 200)}</p></div><main><p>{NOISE}</p><article>{ARTICLE_HTML}</article></main>",
        f"<main>{ARTICLE_HTML}<section id='comments'><article><p>{text(5, 900)}</p></article></section></main>",
        f"<div><div><ul>{MENU_HTML}</ul></div></div><div class='x7'>{ARTICLE_HTML}</div><div><div>{NOISE}</div></div>",
        f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}</table><hr><div><a href='/'>{NOISE}</a></div>",
        f"<body class='sidebar'><div class='has-sidebar'>{ARTICLE_HTML}<div class='sidebar'><p>{text(6, 300)}</div></div>",
        f"<p class='cookie-notice'>{NOISE}{ARTICLE_HTML}<form><p>{NOISE}</p><button>Send</button></form>",
        f"<article><header><h1>A made-up headline</h1></header><p>{FIRST}<div class='ad'>{NOISE}</div><p>{SECOND}",
    ],
    ids=[
        "landmarks",
        "long teaser",
        "comments",
        "no hints",
        "table",
        "class names",
        "open tags",
        "inner advert",
    ],
)
def test_extracts_article_from_varied_layouts(weights, html):
    assert main_text(html, weights) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "html",
    [
        f"<body><form id='page'><nav><ul>{MENU_HTML}</ul></nav><article>{ARTICLE_HTML}</article><button>Send</button></form>",
        f"<form><p>{NOISE}</p></form><form><form><p>{NOISE}</p></form><div>{ARTICLE_HTML}</div><footer>{NOISE}</form>",
        f"<article>{ARTICLE_HTML}<form><h1>Join us</h1><p>{text(7, 80)}</p></form></article>",
        f"<article class='post comments-open sharing_enabled'>{ARTICLE_HTML}<div class='comments is-open'>{NOISE}</div>",
    ],
    ids=[
        "page in a form",
        "other forms stay out",
        "form in the article",
        "state classes",
    ],
)
def test_article_wrappers_are_not_treated_as_boilerplate(weights, html):
    assert main_text(html, weights) == EXPECTED_TEXT


def test_strips_markup_decodes_entities_and_normalizes_whitespace(weights):
    html = """<title>no</title><style>p{}</style><article><![odd[ x ]]><p> Fish &amp;\n chips &lt;b&gt; &#233;&euro;
        <script>var t="</p>no";</script>in<b>one</b><!-- no --> piece<br>again<span hidden>no</span></p></i>
        <p> </p><ul><li>1 < 2<li>two</ul></article>"""
    assert (
        main_text(html, weights)
        == "Fish & chips <b> é€ inone piece again\n\n1 < 2\n\ntwo"
    )


def test_training_on_labelled_pages_updates_weights_and_preserves_signs(spark, weights):
    def make_page(seed: int, label: str) -> str:
        return f"<p>{text(seed, 40)}</p><div {label}><ul>{MENU_HTML}</ul></div>"

    trained_weights = fit_token_weights(
        make_pages_df(
            spark,
            [(seed, None, make_page(seed, "data-content")) for seed in range(200)],
        )
    )
    assert main_text(make_page(999, ""), weights) == text(999, 40)
    assert main_text(make_page(999, ""), trained_weights) == "\n\n".join(
        f"Section {n}" for n in range(6)
    )
    assert (
        trained_weights["word", "unmarked", "plain", "p"]
        > 0
        > trained_weights["tag", "unmarked", "link", "a"]
    )


def test_handles_edge_case_rows_and_very_long_pages(spark, weights):
    long_html = "<article>" + f"<div><b>{NOISE}" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", "<nav>only this</nav>"),
        (None, "u", "bare words"),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [*rows, (4, "u", long_html)]), weights
    )
    assert collect_sorted_rows(result_df) == [
        (1, None, ""),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", ""),
        (4, "u", "\n\n".join([NOISE] * 20_000)),
        (None, "u", "bare words"),
    ]
