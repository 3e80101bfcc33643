"""Tests for main-text extraction. All pages, notices and comments are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scenelake.llm import queries
from scenelake.llm.corpus import read_table
from scenelake.llm.html_blocks import parse_blocks
from scenelake.llm.main_text import (
    BAD,
    GOOD,
    NEARLY_GOOD,
    SHORT,
    BlockThresholds,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tests.llm.made_up import with_clashing_columns

MEDIUM_PARAGRAPH = "The river had risen in the night, and by the morning it was at the door of the mill."
LONG_PARAGRAPH = f"{MEDIUM_PARAGRAPH} They carried the sacks to the loft and waited there for the water to go down again."
KEYWORDS = "cheap boots, garden tools, winter coats, kitchen knives, camping gear, discount vouchers, gift cards"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul>"


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)


def test_classifies_blocks_by_length_stop_words_and_link_density():
    page = f"<p>{LONG_PARAGRAPH}<p>{MEDIUM_PARAGRAPH}<p>Brief.<p>{KEYWORDS}<p><a href='/'>{LONG_PARAGRAPH}</a><p>{LONG_PARAGRAPH} <a href='/'>More</a>"
    assert [
        classify_block(block, BlockThresholds()) for block in parse_blocks(page)
    ] == [GOOD, NEARLY_GOOD, SHORT, BAD, BAD, GOOD]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<p>{LONG_PARAGRAPH}<p>Between.<p>{LONG_PARAGRAPH}",
            [LONG_PARAGRAPH, "Between.", LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<p>Sign in<p>{MEDIUM_PARAGRAPH}{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}",
            [LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<p>Monday<p>{MEDIUM_PARAGRAPH}<p>{LONG_PARAGRAPH}<p>Print<p>{KEYWORDS}",
            [MEDIUM_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<div><h1>Flood</h1><p>{LONG_PARAGRAPH}<p>The end.</div><div>Top</div>{NAV_LINKS_HTML}",
            ["Flood", LONG_PARAGRAPH, "The end."],
        ),
        (
            f"<div><p>{LONG_PARAGRAPH}<h3>Read next</h3>{NAV_LINKS_HTML}</div><p>© {LONG_PARAGRAPH}",
            [LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<h1>Flood</h1><p>{MEDIUM_PARAGRAPH}{NAV_LINKS_HTML}",
            ["Flood", MEDIUM_PARAGRAPH],
        ),
        (
            f"<table><tr><td>{NAV_LINKS_HTML}<td>{LONG_PARAGRAPH}<br><br>Bye.<td>{KEYWORDS}</table>",
            [LONG_PARAGRAPH, "Bye."],
        ),
        (f"{NAV_LINKS_HTML}<p>{KEYWORDS}", []),
    ],
)
def test_unmarked_blocks_inherit_class_from_neighbours(page, blocks):
    assert extract_page_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "furniture",
    [
        "<header><p>{}</header>",
        "<aside><article>{}</article></aside>",
        "<footer>{}</footer>",
        "<div id='cookieNotice'>{}</div>",
        "<section class='reader-comments'><h2>Replies</h2><div class='content'>{}</div></section>",
        "<div role='navigation'>{}</div>",
        "<form><p>{}<button>Send</button></form>",
        "<div style='display: none'>{}</div>",
        "<script>'</p>{}'</script><style>p</style><noscript><p>On</p></noscript><!-- note -->",
    ],
)
@pytest.mark.parametrize(
    "wrapper", ["div", "article", "form", "div class='has-sidebar'"]
)
def test_excludes_prose_in_boilerplate_elements(furniture, wrapper):
    boilerplate = furniture.format(LONG_PARAGRAPH.replace("river", "stream"))
    story = f"<{wrapper}><h1>Flood</h1><p>{LONG_PARAGRAPH}</p>{boilerplate}<p>{LONG_PARAGRAPH}</p></{wrapper.split()[0]}>"
    assert (
        extract_page_text(f"<title>Site</title>{boilerplate}{story}{boilerplate}")
        == f"Flood\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "story",
    [
        "<div><h1>Flood</h1><p>{0}<p>{0}<h2>After</h2><p>{0}</div>",
        "<div><div><h1>Flood</h1></div><div><p>{0}<p>{0}<h2>After</h2><p>{0}</div></div>",
        "<section><h1>Flood</h1><p>{0}<p>{0}</section><section><h2>After</h2><p>{0}</section>",
    ],
)
def test_excludes_unmarked_notices_and_comments_by_position(story):
    boilerplate = LONG_PARAGRAPH.replace("river", "stream")
    comments = f"<div><h3>Two replies</h3>{f'<div><b>Reader</b><p>{boilerplate}</div>' * 2}</div>"
    page = f"<div><p>{boilerplate}</div>{NAV_LINKS_HTML}{story.format(LONG_PARAGRAPH)}{comments}"
    assert (
        extract_page_text(page)
        == f"Flood\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}\nAfter\n{LONG_PARAGRAPH}"
    )


def test_keeps_short_and_non_prose_blocks_inside_article_tag():
    page = f"<p>{MEDIUM_PARAGRAPH}</p><article><header><h1>Kit</h1></header><p>{KEYWORDS}{NAV_LINKS_HTML}<pre>x = 1</pre></article>"
    assert extract_page_text(page) == f"Kit\n{KEYWORDS}\nx = 1"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><P> a&amp;lt;&#233;&#x1F642;\n\t <b>un<i>closed</b>, <a href=x>b</a><br>c <p>\n<p>1 < 2</article>"
    assert extract_page_text(page) == "a&lt;é🙂 unclosed, b c\n1 < 2"


def test_long_deeply_nested_page_is_not_truncated():
    assert extract_page_text(f"<div><b>{LONG_PARAGRAPH}</i>" * 20_000) == "\n".join(
        [LONG_PARAGRAPH] * 20_000
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;!-[]x \x00",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "<a>",
                "<svg>",
                "<![",
                "<div/>",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("<main>" + "".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [
        (1, "u", "<main>🙂"),
        (1, "u", "<main>🙂"),
        (None, None, None),
        (2, "u", ""),
        (3, "u", "&#" + "9" * 5000),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    pages = pages.withColumn("text", pages.url)
    result_df = extract_main_text(pages, keep=("page_id", "url", "text"))
    expected = {
        (1, "u", "🙂", 1): 2,
        (None, None, "", 0): 1,
        (2, "u", "", 0): 1,
        (3, "u", "", 0): 1,
    }
    assert Counter(result_df.collect()) == expected
    assert extract_main_text(pages.filter("false")).isEmpty()
