"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, get_query_plan, prose, stored, table
from tests.support import collect_rows
from tillhouse.llm import jobs
from tillhouse.llm.html_blocks import Block
from tillhouse.llm.main_text import BlockRules, Label, extract_main_text, main_text

FIRST = prose(1)
SECOND = prose(2)
OTHER = prose(3)
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
STORY = f"<h1>Headline</h1><p>{FIRST}<p>Short one.<h2>Part two</h2><p>{SECOND}</p><ul><li>salt<li>flour</ul>"
STORY_BLOCKS = ["Headline", FIRST, "Short one.", "Part two", SECOND, "salt", "flour"]
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>@</article><aside><p>{OTHER}</aside>"
    f"<section id=comments><article><p>{OTHER}</article></section></main><footer><p>{OTHER}</footer>",
    "named": f"<div id=header>Site</div><div class=cookieNotice><p>{OTHER}</div><div class='post tag-ads'>@</div>"
    f"<div class=side_bar><p>{OTHER}</div><ol class=comment-list><li><p>{OTHER}</ol><div class=site-footer>Bye</div>",
    "roles": f"<div role=banner>Site</div><div role=main>@</div><div role=complementary><p>{OTHER}</div>",
    "unnamed": f"<div><div>{LINKS}</div><div><p>{OTHER}</div><div>@</div><div><p>{OTHER}</div><div>© Site</div></div>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{LINKS}<td>@<tr><td>© Site</table>",
    "in a form": f"<form><div class=layout-sidebar>{LINKS}<div>@</div></div><div class=footer>Bye</div></form>",
    "unclosed menu": f"<nav>{LINKS}<article>@</article><footer>Bye",
    "furniture inside": f"<article><p class=byline>By Ana</p>@<div class=ad>{OTHER}</div><h3>Read on</h3>{LINKS}"
    f"<form><p>{OTHER}<input></form><h2>3 Comments</h2><p>{OTHER}</article>",
    "site name as h1": f"<div><div><h1>Site</h1>{LINKS}</div><div>@</div><div>Bye</div></div>",
    "teasers": f"<div class=content>@</div><article><h2><a href=/>More</a></h2><p>{prose(4, 12)}</article>",
    "nested comments": f"<article>@<section><article><footer>Ana</footer><p>{OTHER}</article></section></article>",
    "unnamed comments": "<div><div>@</div>"
    + f"<div><p>{OTHER}</p><a href=/r>Reply</a></div>" * 20
    + "</div>",
    "misleading class": f"<article class='post comments-open'>@</article><div id=comments><p>{OTHER * 9}</div>",
    "columns": f"<div class=content-sidebar-wrap><div class=entry>@</div><div class=sidebar>{OTHER * 9}</div></div>",
    "advert label": "<article>@<div>Advertisement</div></article>",
}


def blocks(page):
    return main_text(page).split("\n\n")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><head><title>Title</title><style>p{}</style><script>'<p>no</p>'</script></head>"
    assert (
        blocks(f"{head}<body class=has-sidebar>{LAYOUTS[layout].replace('@', STORY)}")
        == STORY_BLOCKS
    )


@pytest.mark.parametrize(
    "text, link_density, label",
    [
        (FIRST, 0, Label.GOOD),
        (FIRST, 0.5, Label.BAD),
        (FIRST[:150], 0, Label.NEAR_GOOD),
        (FIRST[:50], 0, Label.SHORT),
        ("buy cheap watches " * 20, 0, Label.BAD),
    ],
)
def test_first_pass_classifies_by_link_density_length_and_stop_words(
    text, link_density, label
):
    assert BlockRules().label(Block(text, "p", link_density), in_article=False) is label


def test_short_blocks_inherit_neighbour_labels_without_markup_hints():
    keyword_spam = "buy cheap watches " * 20
    medium_text = prose(5, 25)
    page = f"<p>Log in{LINKS}<p>{medium_text}{LINKS}<h2>Title</h2><p>{FIRST}<p>Between<p>{SECOND}<p>{medium_text}<p>Tags"
    assert blocks(f"{page}<p>{keyword_spam}<p>Imprint") == [
        "Title",
        FIRST,
        "Between",
        SECOND,
        medium_text,
    ]


def test_short_block_between_good_and_bad_inherits_sibling_label():
    page = f"<div>{LINKS}<p>Read more.</div><div><p>By the sea<p>{FIRST}<p>The end</div><div><p>Visit us.{LINKS}</div>"
    assert blocks(page) == ["By the sea", FIRST, "The end"]


def test_keeps_body_sentences_without_stop_words_and_drops_notices():
    no_stop_words = "Markets rallied sharply Tuesday while investors weighed fresh inflation figures."
    notice = "We use cookies to improve the site, and by browsing it you agree to the terms of our policy."
    page = f"<p>{notice}<p>Dawn.<p>{FIRST}<p>{no_stop_words}<p>{SECOND}{LINKS}"
    assert blocks(page) == ["Dawn.", FIRST, no_stop_words, SECOND]
    assert blocks(f"{LINKS}<p>Closed today.<p>Back soon.{LINKS}<p>Imprint") == [
        "Closed today.",
        "Back soon.",
    ]


def test_keeps_article_without_headline_in_wrapper_with_sidebar_class():
    page = f"<div class=content-sidebar-wrap><div class=entry><p>{FIRST}</div><div class=sidebar><p>{OTHER}</div></div>"
    assert blocks(page) == [FIRST]


def test_keeps_numeric_text_and_drops_label_between_link_lists_in_article():
    page = f"<article><h1>Results</h1><p>{'12 34 ' * 30}</p>{LINKS}<p>Also</p>{LINKS}</article>"
    assert blocks(page) == ["Results", ("12 34 " * 30).strip()]


def test_keeps_very_short_article_without_container_element():
    assert blocks(f"{LINKS}<h1>Note</h1><p>Closed.<p>Back soon.{LINKS}") == [
        "Note",
        "Closed.",
        "Back soon.",
    ]


def test_keeps_article_header_and_drops_site_header():
    page = f"<header><h1>Site</h1></header><div class=post><header><h1>Headline</h1></header><p>{FIRST}</div>"
    assert blocks(page) == ["Headline", FIRST]


def test_handles_html_entities_whitespace_line_breaks_and_hidden_text():
    page = """<h1> A &amp;amp; B&#x21; </h1><article><p>x&nbsp;&lt;b&gt;\n\t<b>y</b>z <a href=/>w</a>
        <br>next<br> <br>last
        <!-- no --><span hidden>no</span><i style='display: none'>no</i><button>no</button><svg><text>no</text></svg>"""
    assert blocks(page) == ["A &amp; B!", "x <b> yz w next", "last"]


def test_malformed_html_does_not_raise():
    rng = random.Random(1)
    fragments = re.split("(?=<)", "".join(LAYOUTS.values()))
    fragments += ["<![x", "<!", "<?", "</", "<a href='", "&#", "&#" + "9" * 5000]
    for _ in range(1500):
        assert isinstance(
            main_text(
                "".join(
                    rng.choices(fragments + EDGE_CASE_TEXTS[1:], k=rng.randrange(30))
                )
            ),
            str,
        )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert blocks("<article>" + f"<p>{FIRST}" * 20_000) == [FIRST] * 20_000
    assert blocks("<article>" + "<div><b>x</i>" * 50_000) == ["x"] * 50_000


def test_handles_nulls_duplicates_and_conflicting_columns_without_shuffle(
    spark, capsys
):
    input_rows = [(None, None, "old"), (1, LINKS, "old"), *[(2, FIRST, "old")] * 2]
    pages_df = table(spark, input_rows, "page_id long, html string, text string")
    result_df = extract_main_text(pages_df).drop("html")
    assert collect_rows(result_df) == [(1, ""), (2, FIRST), (2, FIRST), (None, "")]
    assert "Exchange" not in get_query_plan(result_df, capsys)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_exact_text_of_every_sample_article(spark, large_tables):
    def build_expected_row(page):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        return page["page_id"], page["url"], text, len(text)

    assert sorted(collect_rows(jobs.page_texts(spark, large_tables))) == list(
        map(build_expected_row, stored(large_tables, "pages"))
    )
