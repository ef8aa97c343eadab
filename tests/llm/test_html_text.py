"""Tests for main text extraction from HTML pages."""

import html
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laneledger.llm import queries
from laneledger.llm.html_text import extract_main_text, html_to_main_text
from tests.llm.builders import (
    assert_input_columns_preserved,
    sort_rows,
    generate_text,
    read_parquet_tuples,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

FIRST, SECOND, OTHER = (generate_text(seed, 80) for seed in range(3))
KEYWORD_SPAM = " ".join(["cheap trucks pallets discount"] * 10)
RUSSIAN = "Грузовик выехал со склада рано утром. " * 3 + "Конец."
CHINESE = "卡车清晨从仓库出发，傍晚到达。" * 3
MARKUP_FRAGMENTS = [
    *"<>/&#;'\"= x\x00",
    *"<![ <!-- <? <p> </p> <li> <a <h1> <article> </html>".split(),
]
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">All about us</a></ul>'


def extract_article_blocks(page_html):
    article = page_html.partition("<article>")[2].partition("</article>")[0]
    blocks = (
        html.unescape(re.sub("<b>|<br>", " ", block)).split()
        for block in re.split("</?(?:p|h1)>", article)
    )
    return [" ".join(words) for words in blocks if words]


def test_block_rules_precision_and_recall_without_semantic_tags(medium_dir):
    num_extracted = 0
    num_expected = 0
    true_positives = 0
    for (page_html,) in read_parquet_tuples(medium_dir, "pages", "html"):
        plain_html = re.sub(
            r'(</?)(?:article|nav|footer|div)(?: class="\w+")?>', r"\1div>", page_html
        )
        blocks = Counter(html_to_main_text(plain_html).split("\n\n"))
        expected = Counter(extract_article_blocks(page_html))
        num_extracted = num_extracted + blocks.total()
        num_expected = num_expected + expected.total()
        true_positives = true_positives + (blocks & expected).total()
    assert (
        true_positives / num_extracted > 0.98 and true_positives / num_expected > 0.95
    )


def test_query_returns_full_article_text(spark, small_dir):
    expected = []
    for page_id, url, page_html in read_parquet_tuples(
        small_dir, "pages", "page_id", "url", "html"
    ):
        text = "\n\n".join(extract_article_blocks(page_html))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, small_dir)) == sort_rows(
        expected
    )


# Test ID -> (page HTML, expected main text blocks).
PAGE_CASES = {
    "short between good": (
        f"<p>{FIRST}<div>Short.</div><p>{SECOND}",
        [FIRST, "Short.", SECOND],
    ),
    "short between bad": (
        f"<p>{FIRST}</p>{MENU_HTML}<p>Short.</p>{MENU_HTML}",
        [FIRST],
    ),
    "short at the ends": (
        f"<body><div>Log in</div><div>{FIRST}</div><div>© Us</div>",
        [FIRST],
    ),
    "heading before good": (
        f"{MENU_HTML}<h2>Title</h2><p>{FIRST}</p><h2>More</h2>{MENU_HTML}",
        ["Title", FIRST],
    ),
    "last paragraph": (f"<div><p>{FIRST}<p>The end.</div><p>© Us", [FIRST, "The end."]),
    "near good beside good": (
        f"<p>{FIRST}</p><div>{SECOND[:99]}.</div>{MENU_HTML}",
        [FIRST, f"{SECOND[:99]}."],
    ),
    "near good alone": (
        f"{MENU_HTML}<p>{FIRST[:99]}.</p>{MENU_HTML}",
        [f"{FIRST[:99]}."],
    ),
    "no stop words": (f"<p>{FIRST}<p>{KEYWORD_SPAM}<p>{SECOND}", [FIRST, SECOND]),
    "mostly link": (
        f'<p><a href="x">{OTHER}</a><p>{FIRST} <a href="y">see</a>',
        [f"{FIRST} see"],
    ),
    "declared": (
        f"<div>{OTHER}</div><article><h1>T</h1><p>{KEYWORD_SPAM}{MENU_HTML}<p>Ok</article>",
        ["T", KEYWORD_SPAM, "Ok"],
    ),
    "teaser": (f"<article><p>Next week</p></article><div><p>{FIRST}</div>", [FIRST]),
    "header of the article": (
        f"<article><header><h1>T</h1><p>By me</header><p>{FIRST}",
        ["T", FIRST],
    ),
    "header of the page": (f"<header><h1>Site</h1></header><p>{FIRST}", [FIRST]),
    "wrappers": (
        f'<form><div class="has-sidebar"><h1>T</h1><p>{FIRST}</p><aside>{OTHER}</aside>',
        ["T", FIRST],
    ),
    "comments": (
        f'<main><p>{FIRST}<div id="readerComments"><article>{OTHER}</article></div></main>',
        [FIRST],
    ),
    "short article": (
        f"{MENU_HTML}<article><p>It rained.<p>We left.</article><footer>{OTHER}",
        ["It rained.", "We left."],
    ),
    "tagged article": (
        f'<article class="post tag-social-media"><h2>T</h2><p>{FIRST}',
        ["T", FIRST],
    ),
    "headline above": (
        f'<h1>T</h1><div class="content has-sidebar"><article><p>{FIRST}',
        ["T", FIRST],
    ),
    "page in a form": (
        f"<form>{MENU_HTML}<article><h2>T</h2><p>{FIRST}</article><aside>Hi</aside></form>",
        ["T", FIRST],
    ),
    "long sidebar": (
        f'<article><p>It rained.</article><div class="sidebar">{OTHER}',
        ["It rained."],
    ),
    "nothing but furniture": (
        f'{MENU_HTML}<div class="ad">{OTHER}</div><footer>{FIRST}',
        [],
    ),
    "other languages": (
        f"{MENU_HTML}<div><p>{RUSSIAN}<p>{CHINESE}</div><div>Log in",
        [RUSSIAN, CHINESE],
    ),
    "anchors": (
        f'<article><section id="related-work">{FIRST}</section><section id="market-share">{SECOND}</section>'
        f'<section id="related-posts">{OTHER}',
        [FIRST, SECOND],
    ),
    "linked prose": (
        f'<div><p>{FIRST}<h2><a href="#x">Part two</a></h2><p>See <a href="y">the whole report</a>.<p>{SECOND}',
        [FIRST, "Part two", "See the whole report.", SECOND],
    ),
    "advert in a paragraph": (
        f'<p>{FIRST} <span class="ad">Buy now!</span> End.',
        [f"{FIRST} End."],
    ),
    "discussion": (
        f'<main><article><p>{FIRST}</article><section id="discussion"><p>{OTHER}</main>',
        [FIRST],
    ),
    "furniture": (
        f'<p class="cookie-notice">{OTHER}<p>{FIRST}<div class="ad">{OTHER}</div><p class="read">{SECOND}'
        f"<form><p>{OTHER}</form><footer>{OTHER}",
        [FIRST, SECOND],
    ),
    "unread": (
        f'<title>{OTHER}</title><script>a="</p>{OTHER}"</script><style>{OTHER}</style><!-- {OTHER} -->'
        f'<p hidden>{OTHER}<p style="display: none">{OTHER}<p>{FIRST}<svg/><button>Buy</button>',
        [FIRST],
    ),
    "text": (
        f"<p> {FIRST}\n a&amp;b&nbsp;&#233;&#x1F600; &amp;lt;<i>c</i>d<br>e<br> <br>{SECOND}",
        [f"{FIRST} a&b é😀 &lt;cd e", SECOND],
    ),
}


@pytest.mark.parametrize("page, blocks", PAGE_CASES.values(), ids=PAGE_CASES)
def test_block_rules(page, blocks):
    assert html_to_main_text(page) == "\n\n".join(blocks)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*MARKUP_FRAGMENTS, FIRST])))
def test_malformed_html_yields_normalized_text(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == text.strip() and "  " not in text and "\n\n\n" not in text


def test_handles_edge_case_pages(spark):
    pages = [
        (None, ""),
        (None, ""),
        ("", ""),
        (MENU_HTML, ""),
        (f"\ufeff{FIRST}", FIRST),
        (f"<p>{FIRST} &#{'9' * 5000};", f"{FIRST} \ufffd"),
        ("<div><b>" * 20_000 + FIRST + "</i>" * 20_000, FIRST),
        (f"<p>{FIRST}" * 6000, "\n\n".join([FIRST] * 6000)),
    ]
    pages_df = table(spark, pages, html=pa.string(), wanted=pa.string()).selectExpr(
        "*", "1 AS text"
    )
    extracted = extract_main_text(with_conflicting_columns(pages_df)).toArrow()
    assert len(extracted) == len(pages) and extracted["text"] == extracted["wanted"]
    assert_input_columns_preserved(extracted)
    assert (
        collect_sorted_tuples(extract_main_text(table(spark, [], html=pa.string())))
        == []
    )
