"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import row_counts, frame_with_extra_columns, frame, text
from wickline.llm.main_text import BlockClassifier, extract_main_text, extract_page_text
from wickline.llm.min_cut import solve_min_cut
from wickline.llm.queries import page_texts
from wickline.llm.tables import PAGES

SCHEMA = "page_id bigint, url string, html string"

TITLE = "A title"
FIRST = text(1, 60) + "."
SHORT = "Yes"
LAST = text(2, 45) + "."
ARTICLE = "\n\n".join([TITLE, FIRST, SHORT, LAST])
PARAGRAPHS = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
BODY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
H2_BODY = f"<h2>{TITLE}</h2>{PARAGRAPHS}"
TEASERS = f"<article><h3>{text(10, 4)}</h3><p>{text(11, 30)}.</p></article>" * 3
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{i}'>{text(i, 3)}</a>" for i in range(6)) + "</ul>"
)
FILLER_PARAGRAPHS = f"<p>{text(3, 150)}.</p>" * 3

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article></main>
        <aside><article>{FILLER_PARAGRAPHS}</article></aside><footer>{FILLER_PARAGRAPHS}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="topNav">{LINKS}</div><div class="cookie-bar">{text(4, 30)}.</div>
        <div class="wrap with-sidebar"><div class="post">{BODY}</div><div class="sidebar">{text(5, 20)}</div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div>We use cookies on this site.</div><div>{text(6, 12)}.</div>
        <div>{BODY}</div><div>{LINKS}</div><div>&copy; {text(7, 14)}.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{text(8, 6)}<tr><td>All rights reserved.</table>",
    "title apart": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div>{PARAGRAPHS}</div></div>",
    "comments": f"<article>{BODY}<section id='comments'><article>{FILLER_PARAGRAPHS}</article></section></article>",
    "unnamed comments": f"<div><div>{BODY}</div><div>{f'<div><p>{text(3, 150)}.</div>' * 3}</div></div>",
    "tagged": f"""<article class="post tag-social"><div class="post-header"><h1>{TITLE}</h1></div>{PARAGRAPHS}</article>
        <div class="comments">{FILLER_PARAGRAPHS}</div>""",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="ad">{text(9, 40)}.</div>
        <p>{SHORT}<form><p>Sign up.<button>Go</button></form><p>{LAST}{LINKS}</article>""",
    "in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "article in a form": f"<form><nav>{LINKS}</nav><article>{H2_BODY}</article></form>",
    "described": f'<div class="page-with-sidebar no-ads">{H2_BODY}</div><div class="sidebar">{text(5, 20)}</div>',
    "filed": f'<article class="post has-comments category-social tag-cookies">{H2_BODY}</article>',
    "teasers after the main part": f"<main>{BODY}</main><section>{TEASERS}</section>",
    "teasers after the article": f"<main><article>{BODY}</article><section>{TEASERS}</section></main>",
    "in two parts": f"<article><h1>{TITLE}</h1><p>{FIRST}</article><article><p>{SHORT}<p>{LAST}</article>",
    "unseen": f"""<title>Tab</title><style>p {{}}</style><article><script>a = "</p><p>no";</script><!-- <p>no -->
        {BODY}<p hidden>no</p><div style="display: none">no</div><noscript><p>no</p></noscript></article>""",
    "misnamed body": f'<article><h1>{TITLE}</h1><div class="entry-content share-enabled">{PARAGRAPHS}</div></article>',
    "body in a widget": f'<main><h1>{TITLE}</h1><div class="widget-container"><div class="widget">{PARAGRAPHS}</main>',
    "misnamed body without a landmark": f'<div>{LINKS}</div><div class="story share-enabled">{H2_BODY}</div>',
    "misnamed section": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p>
        <section id="related-work"><h2>{SHORT}</h2><p>{LAST}</p></section></article>""",
    "one teaser elsewhere": f"<div>{BODY}</div><div><article><h3>{text(10, 4)}</h3><p>{text(11, 30)}.</article></div>",
    "linked title": f"<article><header><h1><a href='/self'>{TITLE}</a></h1></header>{PARAGRAPHS}</article>",
    "list of comments": f'<article>{BODY}<ol class="commentlist"><li>{FILLER_PARAGRAPHS}</ol></article>',
    "announced comments": f"<article>{BODY}<h2>3 Comments</h2>{f'<article>{FILLER_PARAGRAPHS}</article>' * 3}</article>",
    "inline advert": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><span class="ad">{text(9, 40)}.</span>
        <p>Y<span class="ad">Buy <b>now</b></span>es</p><p>{LAST}</p></article>""",
    "boxes in the article": f"""<article><h1>{TITLE}</h1><div class="share-buttons">Tell a friend</div>{PARAGRAPHS}
        <div class="related-posts"><h3>{text(12, 2)}</h3>{LINKS}</div></article>""",
    "unclosed": f"<article></span><H1>{TITLE}</h2><p><b>{FIRST}<br><p>Y<i>es</b></div><p>{LAST}",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def classifier(request, spark, data_dir):
    return (
        BlockClassifier()
        if request.param == "prior"
        else BlockClassifier.fit(PAGES.load(spark, data_dir))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(classifier, layout):
    assert extract_page_text(LAYOUTS[layout], classifier) == ARTICLE


def test_decodes_html_entities_once_and_collapses_whitespace(classifier):
    page = "<article><p> a &amp;lt; b&#233;\n\t&#x1F600;<br>c&nbsp;&lt;p&gt; </p><p> </p><ul><li>d<li>e</ul></article>"
    assert extract_page_text(page, classifier) == "a &lt; bé 😀 c <p>\n\nd\n\ne"


def test_ignores_heading_id_derived_from_heading_text(classifier):
    page = f"<article><h2 id='share-prices'>Share prices</h2><p>{FIRST}<h2 id='comments-title'>Replies</h2></article>"
    assert extract_page_text(page, classifier) == f"Share prices\n\n{FIRST}"


def test_link_block_is_dropped_alone_but_kept_between_content_blocks(classifier):
    link = "<p><a href='/x'>source</a></p>"
    assert extract_page_text(f"<article>{link}</article>", classifier) == ""
    assert (
        extract_page_text(
            f"<article><p>{FIRST}</p>{link}<p>{LAST}</p></article>", classifier
        ).split("\n\n")[1]
        == "source"
    )


def test_adjacent_content_overrides_misleading_class_name(classifier):
    misnamed_block = f"<p class='social'>{text(4, 40)}.</p>"
    assert text(4, 40) not in extract_page_text(
        f"<article>{BODY}<div>{misnamed_block}</div></article>", classifier
    )
    assert text(4, 40) in extract_page_text(
        f"<article><p>{FIRST}</p>{misnamed_block}<p>{LAST}</p></article>", classifier
    )


def test_keeps_code_comments_and_sections_with_boilerplate_keywords(classifier):
    parts = ["Advertising", FIRST, "Comments on the proof", LAST, "x = 1 # one"]
    page = """<article><h2>{}</h2><p>{}</p><section id="comments-on-the-proof"><h2>{}</h2><p>{}</p></section>
        <pre>x = 1 <span class="comment"># one</span></pre></article>"""
    assert extract_page_text(page.format(*parts), classifier) == "\n\n".join(parts)


def test_min_cut_matches_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        gains = [rng.randint(-9, 9) for _ in range(8)]
        edges = [
            (*rng.sample(range(8), 2), rng.randint(0, 6))
            for _ in range(rng.randrange(16))
        ]

        def objective(labels):
            cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
            return sum(
                gain for gain, is_selected in zip(gains, labels) if is_selected
            ) - cut_weight, -sum(labels)

        assert tuple(solve_min_cut(gains, edges)) == max(
            product([False, True], repeat=8), key=objective
        )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <! <![ <!-- &# & = ' p h1 li td hr svg article button a x".split()
            + [" "]
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    extract_page_text("".join(parts), BlockClassifier())
    extract_page_text(
        "".join(f"<{'/' * (i % 3 == 0)}{part}>x" for i, part in enumerate(parts)),
        BlockClassifier(),
    )


def test_classifier_learns_weights_from_markup(spark):
    page = f"<article><div>{text(1, 30)}</div></article><aside><p>{text(2, 30)}.</p></aside>"
    fitted = BlockClassifier.fit(frame(spark, [(1, "u", page)], SCHEMA)).weights
    prior = BlockClassifier().weights
    assert (
        fitted.is_paragraph < prior.is_paragraph
        and fitted.in_densest > prior.in_densest
    )


def test_handles_edge_case_null_and_duplicate_pages(crowded):
    cases = [
        ((None, None, None), ""),
        ((1, "u", ""), ""),
        ((2, "u", f"<nav>{LINKS}</nav>"), ""),
        ((3, None, "<article>😀</article>"), "😀"),
        ((4, "u", "<div>" * 5000 + BODY), ARTICLE),
        (
            (5, "u", "<article>" + "<p>word<div class=ad>no</div>" * 10_000),
            "\n\n".join(["word"] * 10_000),
        ),
    ] * 2
    result_df = extract_main_text(
        frame_with_extra_columns(crowded, [page for page, _ in cases], SCHEMA)
    )
    assert row_counts(result_df) == Counter(
        (*page[:2], expected, len(expected)) for page, expected in cases
    )


def test_handles_empty_input(spark):
    assert extract_main_text(frame(spark, [], SCHEMA)).count() == 0


def test_extracts_articles_from_sample_pages(spark, data_dir):
    for row in (
        page_texts(spark, data_dir)
        .join(PAGES.load(spark, data_dir), "page_id")
        .collect()
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
