"""Tests for main text extraction from synthetic pages with varied layouts and malformed HTML."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import add_conflicting_columns, create_df
from wardlight.llm.main_text import extract, with_main_text

LINES = [
    f"Paragraph {number} of the story goes on, with commas, clauses and more words."
    for number in range(4)
]
ARTICLE_HTML = "".join(f"<p>{line}</p>" for line in LINES)
format_split_article = ARTICLE_HTML.replace(
    "</p><p>Paragraph 3", "</p>{}<p>Paragraph 3"
).format
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another long headline, that leads, elsewhere entirely</a>" * 9
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>What a reader thinks, at length, of all this, and of much else, too, as readers do.</p>"
    * 12
)
TITLE_HTML = "<h1>Title</h1>"
INLINE_BOILERPLATE_HTML = (
    f"<div class=ad-box>Buy</div><form>Join</form>{LINK_LIST_HTML}<p hidden>x</p>"
)
ADS_HTML = "<ins class=adsbygoogle>Buy</ins><div aria-label=Advertisement>Buy</div><div data-ad-slot=3>Buy</div>"
BOILERPLATE_BOXES_HTML = "".join(
    f"<div class={name}>Box</div>"
    for name in ("adslot", "cookiebar", "leftsidebar", "relatedposts")
)

THREAD_HTML = "".join(
    f"<div><b>{name}</b><p>Well, yes, I do think so too, in all.</div>"
    for name in ("Ann", "Bo", "Cy")
)
COPYRIGHT_HTML = "<div>Copyright 2025 by the site, its owners and friends</div>"
format_widget = "<div class='page-widget page-widget-{}'><div class=page-widget-container>{}</div></div>".format

LAYOUTS = {
    "wrapper named for its sidebar": f"{COPYRIGHT_HTML}<div class=content-sidebar-wrap><article><h2>Title</h2>{ARTICLE_HTML}</article>",
    "post in a widget": f"<div class='widget Blog'><h3>Title</h3>{ARTICLE_HTML}</div><div class='widget Me'>Hi</div>{COPYRIGHT_HTML}",
    "open for comments": f"<article class='post comments-open'><h2>Title</h2>{ARTICLE_HTML}<div id=comments>{COMMENTS_HTML}</div>",
    "hidden until loaded": f"<body style='visibility:hidden'><div>{TITLE_HTML}{format_split_article('<p hidden>x</p>')}</div>",
    "page builder": f"<main>{TITLE_HTML}<div class=builder-widget-container>{ARTICLE_HTML}</div><div class=share>Share</div>",
    "a widget per block": "<div>"
    + format_widget("heading", TITLE_HTML)
    + "".join(format_widget("text", f"<p>{line}") for line in LINES),
    "split body": f"<div><div class=a><div>{TITLE_HTML}{format_split_article('</div></div><div class=more-text><div>')}</div></div></div>",
    "lead and rest": f"<div><div class=a>{TITLE_HTML}{ARTICLE_HTML.replace('</p>', '</p></div><div class=b><div>', 1)}</div>",
    "unnamed comments in main": f"<main>{TITLE_HTML}{ARTICLE_HTML}<section>{THREAD_HTML}</section></main>",
    "semantic": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{TITLE_HTML}{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}",
    "named": f"<div id=topMenu>{LINK_LIST_HTML}</div><div class=post>{TITLE_HTML}{ARTICLE_HTML}</div><div id=comments>{COMMENTS_HTML}</div>",
    "unnamed": f"<div>{LINK_LIST_HTML}</div><div>We use cookies.</div><div>{TITLE_HTML}{ARTICLE_HTML}</div><div>© Site</div>",
    "unnamed comments": f"<div>{TITLE_HTML}{ARTICLE_HTML}</div><div>{'<div><b>Ann</b><p>Well, yes, I do think so too</div>' * 9}",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{TITLE_HTML}{ARTICLE_HTML}<td>Buy now<tr><td>© Site</table>",
    "line breaks": f"<div>{LINK_LIST_HTML}</div><div>Title<br>{'<br><br>'.join(LINES)}</div>",
    "divs for paragraphs": f"<div>{LINK_LIST_HTML}</div><div>{TITLE_HTML}{ARTICLE_HTML.replace('p>', 'div>')}</div>",
    "siblings": f"<div>{TITLE_HTML}<div>{format_split_article('</div><div>Buy now</div><div>')}</div></div><div>{LINK_LIST_HTML}</div>",
    "sections": f"<article><header>{TITLE_HTML}<p>By us</header><section>{format_split_article('</section><section>')}</article>",
    "furniture inside": f"<main>{TITLE_HTML}{format_split_article(INLINE_BOILERPLATE_HTML)}</main>",
    "comments as articles": f"<article>{TITLE_HTML}{ARTICLE_HTML}<div class=comment-list><article>{COMMENTS_HTML}</article></div>",
    "titled comments": f"<article>{TITLE_HTML}{ARTICLE_HTML}<section> <h3>12 replies to “Title”</h3>{COMMENTS_HTML}</section></article>",
    "longer titled comments": f"<div>{TITLE_HTML}{ARTICLE_HTML}</div><div><h2><b>3</b> Kommentare</h2>{COMMENTS_HTML}</div>",
    "nested articles": f"<article>{TITLE_HTML}{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article></section></article>",
    "loose comments": f"<article>{TITLE_HTML}{ARTICLE_HTML}<h3>2 Comments</h3><ol><li>{COMMENTS_HTML}</ol><h4>Ann</h4>{COMMENTS_HTML}",
    "teaser": f"<article>{TITLE_HTML}{ARTICLE_HTML}</article><article><h2><a href=/next>Next</a></h2>{ARTICLE_HTML}</article>",
    "marked adverts": f"<article>{TITLE_HTML}{format_split_article(ADS_HTML)}</article>",
    "names in one word": f"<div class=maincontent>{TITLE_HTML}{format_split_article(BOILERPLATE_BOXES_HTML)}</div>",
    "microdata": f"<div itemprop=articleBody>{TITLE_HTML}{ARTICLE_HTML}</div><div itemprop=comment>{COMMENTS_HTML}</div>",
    "wrappers": f"<form><div class='page sidebar-left'><div>{TITLE_HTML}{ARTICLE_HTML}</div><p class=notice>Hello</div></form>",
    "unclosed": f"<head><title>Site</title><script>'</p>'</script><div>{TITLE_HTML}{ARTICLE_HTML.replace('</p>', '<b>')}<a href=",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract(LAYOUTS[layout]).split("\n") == ["Title", *LINES]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b&nbsp;c &amp;lt; &#233;&#x4e2d; <i>un</i>broken<!-- x --></p>",
            "a b c &lt; é中 unbroken",
        ),
        (
            "<article><p>Hi<p>Hi<p><a href=x>link</a></article><div class=ad>A long, long advert</div>",
            "Hi\nHi\nlink",
        ),
        (
            "<div><p>A long, long notice, unnamed</div><div class=side><article><h1>Hi</h1></article></div>",
            "Hi",
        ),
        ("plain text, 1 < 2 and AT&T", "plain text, 1 < 2 and AT&T"),
        (
            "<nav>Menu</nav><div class=ad>Buy</div><article></article><footer>Site</footer>",
            "",
        ),
        ("<![odd]><p>kept</p></b></div><!-- never closed <p>hidden</p>", "kept"),
        ("<script>s = '<!--'</script><p>kept</p>", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<p>A <span class=share-price>fee</span> <a class=related-link>rose</a><i class=ad>Buy</i>.",
            "A fee rose.",
        ),
        (
            f"<p title='&#{'7' * 5000};'>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};",
            "\ufffd A \ufffd",
        ),
        (f"<div id=comments>{COMMENTS_HTML}</div>", ""),
    ],
    ids=range(11),
)
def test_handles_character_references_whitespace_and_malformed_html(html, text):
    assert extract(html) == text


@pytest.mark.parametrize(
    ("inset", "lines"),
    [
        (
            "<section id=side-effects><h2>Side effects</h2><p>Few.</section>",
            ["Side effects", "Few."],
        ),
        ("<h2 id=related-work>2 Related Work</h2>", ["2 Related Work"]),
        (
            "<pre><code>x = 1 <span class=hl-comment># one</span></code></pre>",
            ["x = 1 # one"],
        ),
        (
            "<section><h2>Comments in Python</h2><p>Use them.</section>",
            ["Comments in Python", "Use them."],
        ),
        (f"<section id=comments><h2>Comments</h2>{COMMENTS_HTML}</section>", []),
        (f"<div id=discussion><h2>Discussion</h2><div>{COMMENTS_HTML}</div></div>", []),
        ("<div id=sidebar><h2>Sidebar</h2><p>Aside.</div>", []),
        (
            "<h2>Comments</h2><p>They start with a hash.",
            ["Comments", "They start with a hash."],
        ),
        (
            f"<h2>Comments</h2><div>{COMMENTS_HTML}</div><h2>Sources</h2><p>Few.",
            ["Sources", "Few."],
        ),
        ("<p class='footnote address'>Kept.", ["Kept."]),
        (
            "<h2>Sources</h2><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>",
            ["Sources", "One", "Two"],
        ),
    ],
    ids=range(11),
)
def test_anchors_and_syntax_highlighting_are_not_treated_as_boilerplate(inset, lines):
    assert extract(f"<article>{TITLE_HTML}{ARTICLE_HTML}{inset}</article>").split(
        "\n"
    ) == ["Title", *LINES, *lines]


def test_keeps_form_only_if_it_wraps_the_page():
    assert (
        extract(
            f"<form><div class=menu>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div></form><div>Site</div>"
        ).split("\n")
        == LINES
    )
    assert extract(f"<div><p>{LINES[0]}</div><form>{COMMENTS_HTML}</form>") == LINES[0]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> <li> <td> <header> <h1> <main> <![ <!-- & w".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract(" ".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


@given(
    st.lists(
        st.sampled_from(
            ["&#", "&#x", "0" * 4400, "9" * 4400, "65", ";", "<p ", "a='", "'>"]
        )
    )
)
def test_character_references_never_raise(fragments):
    assert isinstance(extract("".join(fragments)), str)


@given(
    st.lists(
        st.sampled_from(
            "page widget sidebar-right nav-open modal-root main-banner".split()
        ),
        max_size=4,
    ),
    st.sampled_from(["article", "main", "div"]),
    st.lists(
        st.sampled_from(
            [
                f"<nav>{LINK_LIST_HTML}</nav>",
                ADS_HTML,
                BOILERPLATE_BOXES_HTML,
                f"<div class=comments>{COMMENTS_HTML}</div>",
            ]
        )
    ),
)
def test_extracts_article_from_arbitrary_wrappers_and_boilerplate(
    wrapper_classes, tag, boilerplate
):
    page = f"<{tag}><h2>Title</h2>{format_split_article(''.join(boilerplate))}</{tag}>"
    for class_name in wrapper_classes:
        page = f"<div class='{class_name}'>{''.join(boilerplate[:1])}{page}{''.join(boilerplate[1:])}</div>"
    assert extract(page).split("\n") == ["Title", *LINES]


def test_handles_edge_case_rows_and_very_long_page(spark):
    schema = "page_id long, html string, text string"
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, "<p>x", None),
        (3, "<p>x", None),
        (None, ARTICLE_HTML * 20_000, None),
    ]
    pages_df = add_conflicting_columns(create_df(spark, rows, schema))
    extracted_df = with_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "x",
        "x",
        "\n".join(LINES * 20_000),
    ]
    assert with_main_text(create_df(spark, [], schema)).isEmpty()
