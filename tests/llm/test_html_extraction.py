"""Tests for HTML text extraction. All pages are synthetic."""

import html
import os
import random
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rackledger.llm.alignment import lcs_indices
from rackledger.llm.corpus import read_table
from rackledger.llm.html_extraction import (
    extract_main_text,
    extract_main_lines,
    pair_nearest_urls,
    outline,
)
from rackledger.llm.html_lines import extract_text_lines
from rackledger.llm.queries import page_texts
from rackledger.session import create_small_dataframe
from tests.comparing import assert_same_rows, records, settings, to_sorted_tuples
from tests.llm.corpus_builder import documents, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_non_semantic_page(section: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    article = "<div>Read on below</div>".join(
        f"<div>{paragraph}</div>" for paragraph in paragraphs
    )
    return f"<div>Welcome to {section}</div>{article}<p>{section} is a trade mark. {generate_text(20, 0)}</p>"


@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 6), max_size=25)
)
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for value in left:
        previous = lengths.copy()
        for i, candidate in enumerate(right):
            lengths[i + 1] = (
                previous[i] + 1
                if value == candidate
                else max(previous[i + 1], lengths[i])
            )
    indices = lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(left[i] in remaining for i in indices)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a <b>bo</b>ld\n &amp;&nbsp;&lt;i&gt; &#x1F642;<br>next<p>open",
            ["a bold & <i> 🙂", "next", "open"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style><!-- <p>c</p> -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a > b" lang=\'"\'>kept</p><p hidden>no</p><p style="display: none">no',
            ["kept"],
        ),
        (
            "<nav><ul><li>Home</nav><form>Sign in</form><aside>More</aside>text<footer>Imprint",
            ["text"],
        ),
        (
            '<div class="cookie-bar">OK?</div><div class="has-sidebar">text</div><div id="comments"><p>Me too',
            ["text"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>me</header>text</article>x",
            ["Title", "text"],
        ),
        (
            "<h1>Title</h1><div>Teaser</div><article>text <button>Like</button></article>",
            ["Title", "text"],
        ),
        (
            '<form><main>text<div class="comments"><article>Me too</article></div></main></form>',
            ["text"],
        ),
        (
            "</div></p>stray<table><tr><td>a<td>b</table>cut <a href='x",
            ["stray", "a", "b", "cut"],
        ),
        (
            "<div>" * 50_000
            + "deep &#"
            + "9" * 5000
            + ";"
            + "</span>" * 50_000
            + "<!--" * 50_000,
            ["deep �"],
        ),
        (
            '<form><div class="ad">Buy</div><h1>Title</h1><p>text</form>',
            ["Title", "text"],
        ),
        (
            "<article><h1>Title</h1>text<article>Me too</article></article><article>Teaser",
            ["Title", "text"],
        ),
        (
            "<div>Buy</div><div><h1>Title</h1><div><p>one</div><div><p>two</div></div><p>Me too",
            ["Title", "one", "two"],
        ),
        (
            '<table><td><a href="/">Home</a><td><p>first of<ul><li>two lines</ul><td>Ad',
            ["first of", "two lines"],
        ),
        (
            '<h2 id="related-work">Related</h2><pre>x  <i class="comment"># y</i></pre>',
            ["Related", "x # y"],
        ),
        (
            '<div class="content-sidebar-wrap"><article><h2>Title</h2><p>Body',
            ["Title", "Body"],
        ),
        (
            '<div class="sidebar-wrap"><article><h2>Title</h2><p>Body<p class="ad">Buy',
            ["Title", "Body"],
        ),
        (
            '<p>Our tagline</p><article class="post comments-open"><h1>Title</h1><p>Body',
            ["Title", "Body"],
        ),
        (
            '<p>Our tagline</p><article class="sponsored"><h1>Title</h1><p>Body',
            ["Title", "Body"],
        ),
        (
            '<article><header><h1>Title</h1><p>Lead</header><section id="related-work"><p>Others</section>'
            '<p class="share-price">Price</p><div class="share-buttons">Share',
            ["Title", "Lead", "Others", "Price"],
        ),
        ('<div class="content-sidebar"><h1>Title</h1><p>Body</div>', ["Title", "Body"]),
        ('<h1>Title</h1><p>Body<p class="comment-text">Me too', ["Title", "Body"]),
    ],
    ids=range(22),
)
def test_extracts_main_lines_from_markup_only(page, expected):
    main_lines, _ = extract_main_lines(extract_text_lines(page), [])
    assert [line.text for line in main_lines] == expected


def test_pairs_urls_by_longest_common_prefix_across_range_partitions(spark):
    rng = random.Random(0)
    paths = {"/" + "".join(rng.choices("ab/", k=rng.randrange(9))) for _ in range(900)}
    addresses = [
        (rng.choice(["hot", "hot", "cold"]), path, page_id)
        for page_id, path in enumerate(sorted(paths))
    ]
    df = create_small_dataframe(
        spark,
        [*addresses, ("alone", "/", -1)],
        "host string, path string, page_id bigint",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs = records(pair_nearest_urls(df.selectExpr("struct(*) AS address")))
    assert len(pairs) == len(addresses)
    for page, partner in (pair.values() for pair in pairs):
        other_paths = [
            path
            for host, path, _ in addresses
            if host == page["host"] and path != page["path"]
        ]
        prefix_lengths = {
            path: len(os.path.commonprefix([page["path"], path]))
            for path in other_paths
        }
        assert prefix_lengths[partner["path"]] == max(prefix_lengths.values())


def test_page_diff_removes_boilerplate_and_keeps_duplicate_articles(spark):
    articles = {
        page_id: [
            generate_text(40, 2 * page_id + 1),
            generate_text(40, 2 * page_id + 2),
        ]
        for page_id in range(12)
    }
    articles[2], articles[11] = articles[0], [
        generate_text(9, seed) for seed in range(100, 102)
    ] + [generate_text(60_000, 9)]
    sections = {page_id: ("news", "shop")[page_id % 2] for page_id in articles}
    rows = [
        (
            page_id,
            f"https://Example.com/{sections[page_id]}/{page_id:02}#top",
            build_non_semantic_page(sections[page_id], paragraphs),
        )
        for page_id, paragraphs in articles.items()
    ]
    # The last page has one more "Read on below" line than its partner, so one occurrence is unaligned and kept.
    articles[11].insert(1, "Read on below")
    expected = [
        (page_id, url, "\n".join(articles[page_id])) for page_id, url, _ in rows
    ]
    edge_cases = [
        (None, None, "<p>same"),
        (None, None, "<p>same"),
        (20, "", None),
        (21, "http://alone.example", "<p>same"),
    ]
    expected_edge_cases = [
        (None, None, "same"),
        (None, None, "same"),
        (20, "", ""),
        (21, "http://alone.example", "same"),
    ]
    extracted_df = extract_main_text(
        documents(spark, [*rows, rows[5], *edge_cases], PAGES_SCHEMA)
    )
    assert_same_rows(
        extracted_df.select("page_id", "url", "text"),
        [*expected, expected[5], *expected_edge_cases],
    )


def test_extracted_text_matches_python_reference(spark):
    rng = random.Random(1)
    notices = [f"Notice {i}" for i in range(12)]
    urls = sorted(
        {
            f"http://{rng.choice('gh')}/{''.join(rng.choices('ab/', k=5))}"
            for _ in range(150)
        }
    )
    pages, expected = {url: [] for url in urls}, []
    for url, notice in product(urls, notices):
        pages[url] += rng.sample([notice, f"{notice} of {url}"], rng.randint(1, 2))
    for idx, url in enumerate(urls):
        neighbours = [
            other
            for other in urls[max(idx - 1, 0) : idx + 2]
            if other != url and other[:8] == url[:8]
        ]
        partner = max(
            neighbours, key=lambda other: len(os.path.commonprefix([url, other]))
        )
        # Notices always appear in the same order, so the lines two pages share form a common subsequence.
        expected.append(
            (
                idx,
                urls.index(partner),
                "\n".join(line for line in pages[url] if line not in pages[partner]),
            )
        )
    rows = [(idx, url, "<br>".join(pages[url])) for idx, url in enumerate(urls)]
    assert_same_rows(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA)).select(
            "page_id", "partner_id", "text"
        ),
        expected,
    )


def test_page_diff_resolves_ambiguous_class_names_within_article():
    def build_page(seed: int) -> str:
        return f'<article><p>{generate_text(40, seed)}<p class="share-price">Up {seed}<p class="share-prompt">Tell your friends'

    main_lines, n_shared = extract_main_lines(
        extract_text_lines(build_page(1)), outline(extract_text_lines(build_page(2)))
    )
    assert [line.text for line in main_lines] == [
        generate_text(40, 1),
        "Up 1",
    ] and n_shared == 1


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()


def test_extracts_complete_articles_from_sample(spark, sample):
    expected = []
    for page_id, url, page in to_sorted_tuples(read_table(spark, sample, "pages")):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        page_texts(spark, sample).select("page_id", "url", "text", "n_chars"), expected
    )
