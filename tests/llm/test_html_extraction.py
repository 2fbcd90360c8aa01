"""Tests for HTML main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.llm import queries
from ratebook.llm.html_extraction import extract_main_text
from ratebook.llm.html_tree import parse_html
from ratebook.llm.wrappers import (
    PageNode,
    Slot,
    extract_main_texts,
    simple_tree_matching,
)
from tests.llm.support import PAGES_SCHEMA, collect_sorted, generate_text
from tests.support import get_dataset_path, create_df, stored

LAYOUTS = {
    "declared": """<header><h1>Site</h1></header><nav>{links}</nav><div id="cookieBanner">{other}</div>
        <main><article><header>{headline}</header>{body}<div class="ad-slot">{other}</div><footer>{other}</footer>
        <section class="comments"><article><p>{other}</p></article></section></article><aside>{other}</aside></main>""",
    "named": """<div class="top-menu">{links}</div><div class="page sidebar-left"><div class="post post-{n}">{headline}
        <div class="entry">{body}</div></div><div class="sidebar">{other}</div></div>
        <div id="comments">{other}</div>""",
    "inside a form": "<form><div>{links}</div><div>{headline}{body}<button>Send</button></div></form>",
    "table": "<table><tr><td>{links}<td>{headline}{body}<tr><td class=footer>{other}</table>",
    "flat": "{links}{headline}{body}<p>{links}</p>",
    "teasers": "<article><a href=/a>More</a> {n}</article><div>{headline}{body}<ul><li>{links}</ul></div>",
}
# These long texts can only be identified as boilerplate by comparing across pages.
NON_SEMANTIC_LAYOUT = f"""<div><p>{generate_text(900, 400)}</p></div><div>{{headline}}{{body}}<div>Share this</div></div>
    <p>{generate_text(901, 400)}</p>"""
MARKUP_FRAGMENTS = (
    "< > ' <p> <div> </div> <li> <h1> <article> <main> <form> <a\thref> x y".split(" ")
)


def page(layout: str, seed: int) -> tuple[str, str]:
    blocks = [
        generate_text(seed, 5),
        *(generate_text(10 * seed + i, 20) for i in range(1 + seed % 4)),
    ]
    links = " ".join(
        f"<a href='/{word}'>{word}</a>" for word in generate_text(500 + seed, 9).split()
    )
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    rendered = layout.format(
        n=seed,
        links=links,
        other=generate_text(700 + seed, 90),
        headline=f"<h1>{blocks[0]}</h1>",
        body=body,
    )
    return (
        f"<html><head><title>t</title></head><body>{rendered}</body></html>",
        "\n\n".join(blocks),
    )


def extract_texts(sources) -> list[str]:
    return extract_main_texts([parse_html(source).body for source in sources])


@pytest.mark.parametrize("pages", [1, 12])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, pages):
    sources, articles = zip(*(page(LAYOUTS[layout], seed) for seed in range(pages)))
    assert extract_texts(sources) == list(articles)


def test_learns_boilerplate_from_pages_with_mixed_layouts():
    sources, articles = zip(
        *(
            page([NON_SEMANTIC_LAYOUT, LAYOUTS["declared"]][seed % 2], seed)
            for seed in range(8)
        )
    )
    assert extract_texts(sources) == list(articles)
    assert extract_texts(sources[:1]) != list(articles[:1])


@pytest.mark.parametrize("layout", [NON_SEMANTIC_LAYOUT, LAYOUTS["declared"]])
def test_duplicate_pages_and_shared_passages_are_not_boilerplate(layout):
    layout_with_passage = layout.replace(
        "{body}", "{body}<p>A passage in every article.</p>"
    )
    sources, articles = zip(
        *(page(layout_with_passage, seed) for seed in [1] * 30 + [2, 3])
    )
    assert extract_texts(sources) == [
        f"{article}\n\nA passage in every article." for article in articles
    ]


@pytest.mark.parametrize("others", [0, 10])
def test_preserves_content_shared_by_article_versions(others):
    versions = [
        f"<article><h1>Title</h1><p>Start<ul><li>Item</ul><p>End {i}</article>"
        for i in range(2)
    ]
    texts = extract_texts(
        [
            *versions,
            *(
                page("<article>{headline}{body}</article>", seed)[0]
                for seed in range(others)
            ),
        ]
    )
    assert texts[:2] == [f"Title\n\nStart\n\nItem\n\nEnd {i}" for i in range(2)]


def test_simple_tree_matching_preserves_order_and_depth():
    def make_node(label, *children):
        return PageNode(label, [], list(children), [])

    def make_slot(label, *children):
        return Slot(label, list(children))

    tree = make_node(
        "a",
        make_node("b", make_node("x"), make_node("y")),
        make_node("c", make_node("z")),
    )
    wrapper = make_slot(
        "a",
        make_slot("c", make_slot("z")),
        make_slot("b", make_slot("y")),
        best_match := make_slot("b", make_slot("x"), make_slot("y")),
        make_slot("z"),
    )
    size, pairs = simple_tree_matching(tree, wrapper)
    assert size == len(pairs) == 4 and pairs[tree.children[0]] is best_match


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a <b>b<br>c<p>d&amp;&#x41;&nbsp;\n e", ["a b c", "d&A e"]),
        (
            '<script>x="</p><p>"</script><!-- <p>no --><P title="a>b">1 < 2</P>tail',
            ["1 < 2", "tail"],
        ),
        (
            "<div hidden><div>a</div>b</div><span style='display: none'>c</span><svg/>d<select><option>e</select>",
            ["d"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div>&lt;p&gt;", ["a", "b", "c", "<p>"]),
        ("a&#" + "9" * 5000 + ";<p class='cut off", ["a\ufffd"]),
    ],
    ids=range(5),
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in parse_html(source).body.blocks()] == blocks


@given(st.lists(st.lists(st.sampled_from(MARKUP_FRAGMENTS)), max_size=4))
def test_extraction_handles_arbitrary_markup(pages):
    assert len(extract_texts(map("".join, pages))) == len(pages)


def test_handles_large_host_and_edge_case_rows(spark):
    cases = [
        (f"http://Large.example/{seed}", *page(NON_SEMANTIC_LAYOUT, seed))
        for seed in range(200)
    ]
    cases += [
        (None, None, ""),
        ("", "", ""),
        (None, "just text", "just text"),
        (None, "<div>" * 5000 + "deep", "deep"),
    ]
    cases += [
        (
            "http://long.example/",
            "<p>a</p><div>b</div>" * 20_000,
            "\n\n".join("ab" * 20_000),
        )
    ]
    rows = [(page_id, url, source) for page_id, (url, source, _) in enumerate(cases)]
    df = create_df(
        spark, PAGES_SCHEMA, [rows[0], *rows, (None, None, "x")]
    ).withColumns({"host": F.lit(1), "text": F.lit(1)})
    result = collect_sorted(extract_main_text(df, cohort_bytes=500_000), "page_id")
    assert [row["text"] for row in result] == [
        cases[0][2],
        *(case[2] for case in cases),
        "x",
    ]
    assert extract_main_text(df.limit(0)).count() == 0


def test_page_texts_query_extracts_articles_from_stored_pages(spark):
    expected = []
    for row in sorted(
        stored(get_dataset_path("sf0.1"), "pages"), key=lambda row: row["page_id"]
    ):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append(
            {
                "page_id": row["page_id"],
                "url": row["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert (
        collect_sorted(queries.page_texts(spark, get_dataset_path("sf0.1")), "page_id")
        == expected
    )
