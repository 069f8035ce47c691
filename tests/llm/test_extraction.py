"""Tests for HTML leaf-block parsing and main-text extraction. All pages are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.blocks import Page
from footfall.llm.extraction import (
    featurize_blocks,
    extract_articles,
    extract_main_text,
    train_extractor,
)
from tests.llm.corpus import prose, evaluate_column, with_conflicting_columns
from tests.samples import make_df, in_order, collect_sorted_rows

LABELLED_SCHEMA = "html string, text string"
MARKUP = """<p> </p> <div> </div> <h1> <a> </a> <li> <td> <br> <br/> <p/> <svg> <title> <script>
    <!-- --> <![ <![CDATA[ ]]> <? < > </ & &# &#x &amp ; = " <main> <header> <nav> <b
    word""".split()


def made_up_page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    """Generate an HTML page and its main text. Even seeds use plain divs, not semantic tags."""
    rng = Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(prose(rng.random(), rng.randint(min_words, max_words)).split())

    def wrap(tag: str, html: str) -> str:
        return f"<{tag}>{html}</{tag.split()[0]}>" if seed % 2 else f"<div>{html}</div>"

    blocks = [
        make_text(2, 6),
        *(make_text(15, 60) for _ in range(paragraphs or rng.randint(2, 6))),
    ]
    article = f"<h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}"
    links = "".join(
        f"<li><a href='/'>{make_text(1, 3)}</a>" for _ in range(rng.randint(2, 6))
    )
    html = wrap("nav", f"<ul>{links}</ul>") + wrap("div class='ad'", make_text(4, 12))
    html += wrap("article", article) + wrap("aside", f"<ul>{links}</ul>")
    html += f"<div id='comments'><p>{make_text(20, 200)}</div>" * rng.randint(0, 1)
    return html + wrap("footer", f"© {make_text(2, 8)}"), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(made_up_page, range(80)),
        made_up_page(0),
        (None, "a"),
        ("<p>a", None),
        ("", ""),
    ]
    return train_extractor(
        with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p><b>one<br><p> t<i>w</i>o\n&nbsp;and</p>three",
            ["one", "two and", "three"],
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &copy 1 < 2 AT&T",
            ["<p> &amp; éé © 1 < 2 AT&T"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<p>a<span hidden>x</span>b<div style='display: none'><p>y</div>c",
            ["ab", "c"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul><table><td>e<td>f</table>", [*"abcdef"]),
        ("</div><p>a<svg><title>x</title></svg>b<select><option>y</select>", ["ab"]),
        ("<p>a<![if odd]>b<![bogus[c]]></p><a href='cut off", ["ab"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_into_plain_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(MARKUP) | st.text(max_size=2), max_size=30).map("".join)
)
def test_features_are_finite_for_malformed_html(html):
    assert np.isfinite(featurize_blocks([Page(html)]).features).all()


def test_removes_boilerplate_from_held_out_pages(spark, model):
    pages, articles = zip(*map(made_up_page, range(1000, 1100)))
    extracted = evaluate_column(spark, pages, extract_main_text("text", model))
    assert sum(map(str.__eq__, extracted, articles)) >= 97


def test_returns_one_row_per_edge_case_page(spark, model):
    html, text = made_up_page(1)
    nested_html = html.replace("<article>", "<div>" * 5000 + "<article>")
    cases = [
        (None, ""),
        ("", ""),
        (html, text),
        (html, text),
        (nested_html, text),
        made_up_page(3, 5000),
    ]
    rows = [(len(text) or None, None, html) for html, text in cases]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    articles_df = extract_articles(
        pages_df.selectExpr("*", "1 AS text", "2 AS n_chars"), model
    )
    assert collect_sorted_rows(articles_df) == in_order(
        (len(t) or None, None, t, len(t)) for _, t in cases
    )
    assert collect_sorted_rows(extract_articles(pages_df.limit(0), model)) == []


def test_untrained_model_extracts_empty_text(spark):
    untrained_model = train_extractor(make_df(spark, [], LABELLED_SCHEMA))
    assert evaluate_column(
        spark, [made_up_page(0)[0]], extract_main_text("text", untrained_model)
    ) == [""]
