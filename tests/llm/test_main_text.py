"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import write_table
from tests.support import collect_sorted_rows
from tillhouse.llm.main_text import extract_main_text, main_text, run_extract_main_text

FIRST_PARAGRAPH = (
    "The harbour opened at dawn, and the boats, heavy with nets, went out."
)
SECOND_PARAGRAPH = "By noon the wind had turned, so most of them came home early."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{n}'>Section number {n} of the site</a>" for n in range(9)
    )
    + "</ul>"
)
COMMENT_HTML = "<p>" + "I agree, really, with all of this, and more, " * 12 + "</p>"

PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Us, 2020</footer>",
    "unnamed boxes": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
    "longer comments": f"<div class=post>{ARTICLE_HTML}</div><section id=comments><article>{COMMENT_HTML}</article></section>",
    "comments inside": f"<article>{ARTICLE_HTML}<div class='userComments'>{COMMENT_HTML}</div></article>",
    "advert inside": f"<article><p>{FIRST_PARAGRAPH}</p><div class='ad-slot'>Buy, buy, buy</div><p>{SECOND_PARAGRAPH}</p></article>",
    "links inside": f"<article><p>{FIRST_PARAGRAPH}</p>{MENU_HTML}<p>{SECOND_PARAGRAPH}</p></article>",
    "sidebar": f"<div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_HTML}</div></div>",
    "notice and form": f"<div class=cookie-bar>{COMMENT_HTML}</div><main>{ARTICLE_HTML}<form>{COMMENT_HTML}<input></form></main>",
    "scripts": f"<script>let p = '<p>no</p>';</script><style>p {{}}</style><div>{ARTICLE_HTML}<!-- <p>no</p> --></div>",
    "hidden": f"<div>{ARTICLE_HTML}<p hidden>no</p><div style='display: none'>{COMMENT_HTML}</div></div>",
    "siblings": f"<div><div><p>{FIRST_PARAGRAPH}</p></div><aside>{COMMENT_HTML}</aside><div><p>{SECOND_PARAGRAPH}</p></div></div>",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</p></section><section><div>{SECOND_PARAGRAPH}</div></section></article>",
    "layout table": f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "form around all": f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
    "unclosed": f"<article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</article><footer>Us",
    "inline advert": f"<div><p>{FIRST_PARAGRAPH} <span class=sponsored>Buy now</span></p><p>{SECOND_PARAGRAPH}</p></div>",
    "named wrapper": f"<main><div class=x1>{ARTICLE_HTML}</div><div class=x2><div><p>Nice, thanks</p></div></div></main>",
    "unnamed notice": f"<p>We use cookies.</p><div>{ARTICLE_HTML}</div><div><p>Imprint, terms</p></div>",
    "teasers": f"<div><article>{ARTICLE_HTML}</article><article><p>Read this next, too</p></article></div>",
    "no markup": f"  {FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH} ",
}


@pytest.mark.parametrize("case", PAGE_LAYOUTS)
def test_extracts_article_without_boilerplate(case):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Title</title></head><body>{PAGE_LAYOUTS[case]}</body>"
        )
        == ARTICLE_TEXT
    )


def test_preserves_short_parts_of_split_article():
    wrap_part = "<div class=part>{}</div>".format
    page = f"<h1>Boats</h1>{wrap_part(ARTICLE_HTML * 9)}<div class=x>Buy now</div>{wrap_part('<p>End.</p>')}"
    assert main_text(page) == " ".join(["Boats", *[ARTICLE_TEXT] * 9, "End."])


def test_preserves_all_article_content():
    page = f"""<article><header><h1>Nets &amp; boats</h1></header>{ARTICLE_HTML}
        <H2 id=search title="a > b">Why</h2><svg/>
        <ul><li>one<li>t<i>w</i>o</ul><blockquote>&#8220;Calm&#x201D;</blockquote><p><a href=x>Source</a></p>
        <pre>a\n  &lt;b&gt;</pre><table><tr><td>1<td>2</table>End</article>"""
    assert (
        main_text(page)
        == f"Nets & boats {ARTICLE_TEXT} Why one two “Calm” Source a <b> 1 2 End"
    )


@pytest.mark.parametrize(
    "page",
    [
        "",
        " \n",
        "<html><body></body></html>",
        MENU_HTML,
        f"<footer>{ARTICLE_HTML}</footer>",
    ],
)
def test_page_without_article_returns_empty_string(page):
    assert main_text(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 50_000 + ARTICLE_HTML) == ARTICLE_TEXT
    assert main_text(f"<article>{ARTICLE_HTML * 20_000}</article>") == " ".join(
        [ARTICLE_TEXT] * 20_000
    )


HTML_FRAGMENTS = (
    "< > </ <! <![ ]]> <!-- --> <? & &# ; = ' p a li td div article script x é".split()
    + [" ", "9" * 5000]
)


@given(
    st.lists(
        st.sampled_from(
            HTML_FRAGMENTS
            + ["<p>", "<li>", "<a>", "</p>", "<div>", "</div>", "<button>"]
        ),
        max_size=40,
    )
)
def test_malformed_markup_never_raises(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<a b='", "<!--", "<![", "<script>", "<p x= "]
)
def test_parses_repeated_unterminated_markup_in_linear_time(unfinished):
    assert main_text(ARTICLE_HTML + unfinished * 300_000) == ARTICLE_TEXT


def test_replaces_overlong_character_references():
    assert (
        main_text(f"<p>a&#{'9' * 5000};b &#{'0' * 5000}65;</p>")
        == "a\N{REPLACEMENT CHARACTER}b A"
    )


def test_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    rows = [(None, "x", 1), (ARTICLE_HTML, "y", 2), (ARTICLE_HTML, "y", 2)]
    pages_df = spark.createDataFrame(rows, "html string, text string, computed int")
    assert collect_sorted_rows(extract_main_text(pages_df), "text", "computed") == [
        ("", 1),
        (ARTICLE_TEXT, 2),
        (ARTICLE_TEXT, 2),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_counts_code_points(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "pages",
        page_id=[1, None],
        url=[None, "u"],
        html=["<p>é 😀</p>", None],
    )
    assert collect_sorted_rows(run_extract_main_text(spark, data_dir)) == [
        (None, "u", "", 0),
        (1, None, "é 😀", 3),
    ]
