from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from millrace.llm.html_blocks import content_blocks
from millrace.llm.html_extraction import TemplateRules, extract_main_text, suffix_array
from tests.llm.support import make_prose, with_clashing_columns
from tests.support import create_df, rows_of

MENU_HTML = "".join(f"<li>{word}</li>" for word in ("Home", "News", "Sport", "Contact"))
LEGAL_NOTICE = "All rights are reserved by the owners of this made-up site."


def extract_texts(spark, pages, **options) -> list[str]:
    pages_df = create_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    return [
        text
        for _, text in rows_of(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


def make_non_semantic_html(*blocks: str) -> str:
    return f"<ul>{MENU_HTML}</ul>{''.join(f'<div>{block}</div>' for block in blocks)}<div>{LEGAL_NOTICE}</div>"


@settings(database=None, deadline=None)
@given(
    strategies.lists(strategies.integers(0, 2), max_size=60), strategies.integers(1, 9)
)
def test_suffix_array_matches_naive_prefix_sort(tokens, depth):
    suffixes, ranks = suffix_array(np.array(tokens, np.uint64), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        (
            "<p>a &amp;lt; b&#233;&copy;\n\t c<p><b>un</b>closed<br>line",
            ["a &lt; bé© c", "unclosed line"],
        ),
        (
            "<title>t</title><script>x = '</p>'</script><style>p{}</style><!-- <p>c --><p>1 < 2",
            ["1 < 2"],
        ),
        (
            "<nav>menu</nav><div>loose</div><article><header><h1>Title</h1></header>Body</article>",
            ["Title", "Body"],
        ),
        (
            "<article>a<div class='ad-slot'><p>buy</div>b<form>mail</form><aside>see</aside></article>",
            ["a", "b"],
        ),
        (
            "<main>text<section id=comments><article>first!</article></section></main>more",
            ["text"],
        ),
        (
            "<body class=sidebar><div class='has-sidebar'>a <span hidden>b</span>c</div><footer>d",
            ["a c"],
        ),
        (
            "<ul><li class=ad>buy<li>one<li>two</ul><p class=notice>mind<p>three",
            ["one", "two", "three"],
        ),
        (
            '<form><MAIN><A title="a > b">link</A></MAIN></form></div></p><p unfinished',
            ["link"],
        ),
        (
            "<div><a>Home</a> &raquo; <a>News</a></div><p>see <a>this</a><p>***",
            ["see this", "***"],
        ),
        ("<p>&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a b='" * 20_000, ["deep"]),
    ],
    ids=range(11),
)
def test_extracts_content_blocks_from_markup(source, texts):
    assert content_blocks(source.encode())["texts"] == texts


def test_non_semantic_boilerplate_is_detected_per_host(spark):
    bodies = [make_prose(30, seed) for seed in range(4)]
    urls = [
        "http://a.example/1",
        "https://A.example:8080/2",
        "https://me@a.example/3",
        "http://b.example/1",
    ]
    *same_host_texts, other_host_text = extract_texts(
        spark,
        [(url, make_non_semantic_html(body, body)) for url, body in zip(urls, bodies)],
    )
    assert same_host_texts == [f"{body}\n\n{body}" for body in bodies[:3]]
    assert other_host_text.startswith("Home") and other_host_text.endswith(LEGAL_NOTICE)


def test_removes_rotating_ads_within_host(spark):
    bodies = [make_prose(40, seed) for seed in range(90)]
    pages = [
        ("//a.example", make_non_semantic_html(make_prose(10, 100 + i % 30), body))
        for i, body in enumerate(bodies)
    ]
    assert extract_texts(spark, pages) == bodies


def test_removes_site_wide_boilerplate_but_keeps_text_shared_by_some_articles(spark):
    bodies = [make_prose(30, max(seed, 3)) for seed in range(10)]
    pages = [
        ("//a.example", f"<article><p>{body}<p>{LEGAL_NOTICE}</article>")
        for body in bodies
    ]
    assert extract_texts(spark, pages) == bodies


def test_preserves_duplicate_articles_without_semantic_markup(spark):
    bodies = [make_prose(30, max(seed, 3)) for seed in range(10)]
    pages = [
        *(("//a.example", make_non_semantic_html(body)) for body in bodies),
        ("//a.example", make_non_semantic_html()),
    ]
    assert extract_texts(spark, [*pages, *[("//b.example", bodies[0])] * 2]) == [
        *bodies,
        "",
        bodies[0],
        bodies[0],
    ]


def test_host_sharding_does_not_change_results_at_threshold(spark, either_join):
    common = make_prose(12, -1)
    rare = make_prose(12, -2000)
    extras = [[common]] * 40 + [[rare]] * 39 + [[]] * 321
    random.Random(1).shuffle(extras)
    blocks = [[make_prose(40, 10 + i), *extra] for i, extra in enumerate(extras)]
    pages = [
        (f"http://a.example/{i}", make_non_semantic_html(*page_blocks))
        for i, page_blocks in enumerate(blocks)
    ]
    expected = [
        "\n\n".join(block for block in page_blocks if block != common)
        for page_blocks in blocks
    ]
    rules = TemplateRules(common_share=40 / 400)
    assert (
        extract_texts(spark, pages, rules=rules, shard_bytes=1000)
        == extract_texts(spark, pages, rules=rules)
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = make_prose(100_000, 1)
    page = (4, "http://a.example", "<p>" + make_prose(20, 2))
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, None, long_text),
        (3, None, long_text),
        page,
        page,
    ]
    pages_df = with_clashing_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    expected = [
        (None, long_text),
        (1, ""),
        (2, ""),
        (3, long_text),
        (4, make_prose(20, 2)),
        (4, make_prose(20, 2)),
    ]
    assert rows_of(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_texts(spark, []) == []
