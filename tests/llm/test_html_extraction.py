"""Test main text extraction on synthetic pages with known article text."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapflow.llm import queries
from snapflow.llm.html_extraction import extract_main_text, find_consensus_paths
from snapflow.llm.html_page import Page
from tests.compare import rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    collect_by_key,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
)

ARTICLE = random_text(1, 30)
OTHER = random_text(2, 80)
STORY = "Title the story is a good deal longer than that"


def own_text(markup: str) -> str:
    page = Page(markup)
    return page.text_at(page.best_key())


def make_unlabelled_page(page_id: int, article_word_count: int) -> str:
    """Build a two-column page where no tag or class identifies the article column."""
    article_html = f'<div class="col-{page_id} zq"><p>{random_text(page_id, article_word_count)}</p></div>'
    return f'<body class="p{page_id}"><div id="w">{article_html}<div class="xv"><p>{random_text(-1 - page_id, 40)}</p></div></div>'


@pytest.mark.parametrize(
    "markup",
    [
        f"<header>{OTHER}</header><nav>{OTHER}</nav><main><p>{ARTICLE}</main><aside>{OTHER}</aside><footer>{OTHER}",
        f"<div class='siteHeader'><h1>Site</h1></div><div id=story>{ARTICLE}</div><div id='sidebar-2'>{OTHER}</div>",
        f"<article>{ARTICLE}</article><section id=comments><article><p>{OTHER}</p></article></section>",
        f"<article><div class='ad-slot'>{OTHER}</div><p>{ARTICLE}<form>{OTHER}<input></form><p hidden>x</article>",
        f"<article><p>{ARTICLE} <span class=sponsored>x</span><p class='cookie-notice'>{OTHER}</article>",
        f"<form><div class='layout-sidebar'><main>{ARTICLE}</main><div role=navigation>x</div></div></form>",
        f"<div class='post tag-social has-ads'>{ARTICLE}<div><a>one</a> | <a>two more</a> | <a>three</a></div></div>",
        f"<table><tr><td><a href=x>{OTHER}</a><td>{ARTICLE}<tr><td style='display: none'>{OTHER}</table>",
        f"<title>x</title><script>a = '</p><p>{OTHER}'</SCRIPT ><!-- <p>{OTHER} --><style>p {{}}</style>{ARTICLE}",
        f"<article><p>{ARTICLE}<section class=comments-area><article><p>{OTHER}</article></section></article>",
        f"<main><p>{ARTICLE}<ol class=commentlist><li><article class=comment-body>{OTHER}</article></ol></main>",
        f"<main><div class=post><p>{ARTICLE}</div><div class=widget-area><div class=widget><p>{OTHER}</main>",
        f"<div><div class=post-body><p>{ARTICLE}</div><div class=popular-post><p>x</div><div class=text-muted>y</div>",
        f"<article><p>{ARTICLE}<span class=ad-label>x</span><section class=newsletter-cta><p>{OTHER}</article>",
        f"<div class='post comments-open'><h1>{ARTICLE}</h1><div id=disqus_thread>x</div></div>",
        f"<main><div id=topnav>x</div><p>{ARTICLE}<ins class=adsbygoogle>x</ins><p class=copyright>x</main>",
        f"<div title='a > b' data-x=\"<nav>\"></span>{ARTICLE}<svg/><svg><text>x</text></svg><a href='cut",
    ],
)
def test_removes_boilerplate(markup):
    assert own_text(markup) == ARTICLE


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p> a\n\t b </p><p></p><p>c<br>d<p><b>e<i>f</b>g</i>", "a b c d efg"),
        (
            "1 < 2 &amp;&lt;b&gt; &eacute;&#233;&#xE9; &amp;amp; &unknown; &amp",
            "1 < 2 &<b> ééé &amp; &unknown; &",
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        (
            "<article><header><h1>Title</h1>by me</header><section>part</section><ul><li>a<li>b",
            "Title part a b",
        ),
        (
            "<main><h2 id=related-work>Work</h2><pre>x <span class=comment># y</span></pre><a>z</a>",
            "Work x # y z",
        ),
        (
            "<div class=a><h1>Title</h1><p>short</div><div class=b><p>longer opinion</div>",
            "Title short",
        ),
        (
            "<h1>Site</h1><div><h1>Title</h1><div class=a>the story is a good deal longer than that</div></div>",
            STORY,
        ),
        (
            "<article><div class=entry-header><h1>Title</h1>by me</div><p>the story itself",
            "Title the story itself",
        ),
        (
            "<article><header><hgroup><h1>A <i>title</i></h1></hgroup><nav><h2>x</h2></nav></header>y",
            "A title y",
        ),
        (
            "<div class=text><div>one</div><div>and a longer paragraph</div></div>",
            "one and a longer paragraph",
        ),
        ("<nav>only</nav><div class=ad>furniture</div>", ""),
    ],
)
def test_decodes_and_joins_text(markup, text):
    assert own_text(markup) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{}</h1><p>{}</p><section id=social-impact><p>{}</section></article>",
        "<article><h1>{}</h1><section id=ad-revenue>{}</section><p><span class=share-price>{}</span></article>",
        "<article><h1>{}</h1><div class=text-widget>{}</div><div class=text-widget><p>{}</div></article>",
        "<article><h2 class=section-header>{}</h2><p>{}<div class=share-mastodon><a>Toot</a></div><p>{}</article>",
        "<p>Powered by us</p><form id=page><h2>{}</h2><p>{}<p>{}</form>",
        "<div class='widget Blog'><h3>{}</h3><div class=post-body>{}<br>{}</div></div><div class=widget>About me</div>",
        "<form><table><tr><td><b>{}</b><br>{}<br>{}<td>Sign in.</table></form>",
        "<div class=post><div class=post-header><h1>{}</h1>by me</div><div class=post-body><p>{}<p>{}</div></div>",
        "<main><h2>{}</h2><section class=one><p>{}</section><section class=two><p>{}</section></main>",
        "<div class=page><h1>{}</h1><div class=lead>{}</div><div class=body><div class=inner><p>{}</div></div></div>",
        "<div><a>Home</a></div><div><p>{}<p>{}</div><div><p>{}</div>",
        f"<div class=layout-sidebar><article>{{}} {{}} {{}}</article></div><div class=footer>{OTHER * 9}</div>",
    ],
)
@pytest.mark.parametrize("depth", [0, 70])
def test_extracts_full_article_at_any_nesting_depth(layout, depth):
    assert (
        own_text("<div class=level>" * depth + layout.format("Title", ARTICLE, OTHER))
        == f"Title {ARTICLE} {OTHER}"
    )


@pytest.mark.parametrize("depth", [10, 70, 3000])
def test_selects_article_column_at_any_nesting_depth(depth):
    assert own_text("<div>" * depth + make_unlabelled_page(1, 100)) == random_text(
        1, 100
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ /> <!-- <div <p <li <td <tr <a <nav <h1 <header <script div p a =' &# x".split()
        )
    )
)
def test_tolerates_malformed_markup(fragments):
    assert (text := own_text("".join(fragments))) == text.strip()


def test_host_consensus_overrides_misleading_page_score(spark):
    word_counts = {1: 100, 2: 120, 3: 90, 4: 15}
    values = [
        (page_id, f"http://A.example/{page_id}", make_unlabelled_page(page_id, count))
        for page_id, count in word_counts.items()
    ]
    values += [
        (5, "http://a.example/5", f"<main>{ARTICLE}</main>"),
        (6, "http://b.example/", make_unlabelled_page(4, 15)),
    ]
    pages_df = table(spark, values, PAGES_SCHEMA)
    assert rows(find_consensus_paths(pages_df), "host", "path") == [
        ("a.example", "body>div#w>div.col.zq")
    ]
    assert rows(extract_main_text(pages_df), "page_id", "text", "by_consensus") == [
        *(
            (page_id, random_text(page_id, count), True)
            for page_id, count in word_counts.items()
        ),
        (5, ARTICLE, False),
        (6, random_text(-5, 40), False),
    ]


def test_host_can_have_multiple_templates_with_tied_votes(spark):
    templates = ["<main>{}</main>", "<div class=story>{}</div>"]
    pages_df = table(
        spark,
        [(n, "http://a.example/", templates[n % 2].format(n)) for n in range(600)],
        PAGES_SCHEMA,
    )
    assert rows(find_consensus_paths(pages_df), "path", "votes") == [
        ("body>div.story", 300),
        ("body>main", 300),
    ]
    assert rows(extract_main_text(pages_df), "page_id", "text", "by_consensus") == [
        (n, str(n), True) for n in range(600)
    ]


def test_ignores_empty_container_at_consensus_path(spark):
    markups = [
        *["<div class=story>text</div>"] * 3,
        f"<div class=story> </div><article>{ARTICLE}</article>",
    ]
    pages_df = table(
        spark,
        [
            (page_id, "http://a.example/", markup)
            for page_id, markup in enumerate(markups)
        ],
        PAGES_SCHEMA,
    )
    assert rows(extract_main_text(pages_df), "page_id", "text", "by_consensus")[-1] == (
        3,
        ARTICLE,
        False,
    )


def test_matches_reference_scoring_and_voting_for_skewed_templates(spark):
    rng = random.Random(1)
    values = []
    scored_pages = []
    for page_id in range(400):
        host, template = rng.choice("ab"), "t" + "x" * int(rng.expovariate(0.25))
        texts = {
            name: random_text(rng.randrange(10**6), rng.randint(1, max_words))
            for name, max_words in (("l", 60), ("r", 25))
        }
        markup = "".join(
            f"<div class={name}><p>{text}</div>" for name, text in texts.items()
        )
        values.append(
            (
                page_id,
                f"http://{host}/{page_id}",
                f"<div class={template}>{markup}</div>",
            )
        )
        scores = {
            f"body>div.{template}": (
                sum(map(len, texts.values())) / 2,
                " ".join(texts.values()),
            )
        }
        scores |= {
            f"body>div.{template}>div.{name}": (len(text), text)
            for name, text in texts.items()
        }
        scored_pages.append(
            (host, scores, max(scores, key=lambda path: scores[path][0]))
        )

    votes = Counter((host, best_path) for host, _, best_path in scored_pages)
    expected = []
    for page_id, (host, scores, best_path) in enumerate(scored_pages):
        consensus_paths = sorted(
            (-votes[host, path], -len(path), path)
            for path in scores
            if votes[host, path] >= 2
        )
        path = consensus_paths[0][2] if consensus_paths else best_path
        expected.append((page_id, path, scores[path][1], bool(consensus_paths)))
    assert sum(count >= 2 for count in votes.values()) > 20
    extracted_df = extract_main_text(table(spark, values, PAGES_SCHEMA))
    assert (
        rows(extracted_df, "page_id", "content_path", "text", "by_consensus")
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(3, 100_000)
    values = [
        (1, "http://a.example/", None),
        (2, None, ""),
        (3, None, "<div><b>" * 30_000 + long_text),
        (None, "", "plain"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, values, PAGES_SCHEMA),
        "text",
        "host",
        "keys",
        "_page_key",
        "_path_key",
        "_fields",
    )
    actual = collect_by_key(extract_main_text(pages_df), "page_id")
    assert {page_id: row["text"] for page_id, row in actual.items()} == {
        1: "",
        2: "",
        3: long_text,
        None: "plain",
    }
    assert (actual[1]["content_path"], actual[1]["host"], actual[1]["_path_key"]) == (
        None,
        "mine",
        "mine",
    )
    assert extract_main_text(pages_df.union(pages_df)).count() == 8
    assert rows(extract_main_text(table(spark, [], PAGES_SCHEMA))) == []


def test_main_texts_query_extracts_sample_articles(spark, sample_dir):
    def extract_article(markup: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page_id, extract_article(markup))
        for page_id, markup in rows(
            run_sql(sample_dir, "SELECT page_id, html FROM pages")
        )
    ]
    assert rows(
        queries.main_texts(spark, sample_dir), "page_id", "text", "n_chars"
    ) == [(*row, len(row[1])) for row in expected]
