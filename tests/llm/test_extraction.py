import pytest

from flowsurge.llm.extraction import extract_main_text
from tests.llm.corpora import table, with_conflicting_columns

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning the lower road was closed to all traffic."
)
SECOND_PARAGRAPH = (
    "Crews worked through the day; the bridge, however, will stay shut until Friday."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>Well, I for one saw this coming, and said so, many times, to anyone at all.</p>"
    * 9
)
MENU_HTML = (
    '<ul><li><a href="/a">Weather, roads and more</a><li><a href="/b">Sport</a></ul>'
)

PAGES = {
    "semantic markup": (
        f"<html><head><title>Flood</title><style>p{{}}</style></head><body><header>Daily</header>"
        f"<nav>{MENU_HTML}</nav><main><article><h1>Flood</h1>{BODY}<div class='share'>Share, now.</div>"
        f"</article><section id=comments>{COMMENTS_HTML}</section></main><aside>{COMMENTS_HTML}</aside>"
        f"<form><p>Sign up, today.</p></form><footer>&copy; Daily</footer></body></html>",
        f"Flood\n{ARTICLE}",
    ),
    "names that say nothing": (
        f'<div class="a">{MENU_HTML}</div><div class="b"><div class="c"><h2>Flood</h2>{BODY}'
        f'<ul><li>Sandbags<li>Pumps</ul></div><div class="d"><p>Buy boots</p><p>Cheap</p></div>'
        f'</div><div class="e">All rights reserved.</div>',
        f"Flood\n{ARTICLE}\nSandbags\nPumps",
    ),
    "short article beside long chatter": (
        f"<article><p>{FIRST_PARAGRAPH}</p></article><div>{COMMENTS_HTML}</div>",
        FIRST_PARAGRAPH,
    ),
    "story beside an article that is a teaser": (
        f"<div>{BODY}</div><article><p>Next week at the fair</p></article>",
        ARTICLE,
    ),
    "story that goes on outside the article": (
        f"<article><p>The town woke up to water in its streets.</p></article><div>{BODY}</div>",
        f"The town woke up to water in its streets.\n{ARTICLE}",
    ),
    "heading outside the body": (
        f"<article><header><h1><a href=/>Flood</a></h1></header><div><div>{BODY}</div></div>",
        f"Flood\n{ARTICLE}",
    ),
    "references, inline tags and white space": (
        "<P> Fish &amp;\n\t<b>chi</b>ps&#33; <a href='x>y'>See</a> &lt;p&gt; &amp;lt; 1 < 2 "
        "&#x1F600;",
        "Fish & chips! See <p> &lt; 1 < 2 😀",
    ),
    "unclosed and stray tags": (
        "<article><p><b>One.<br><p>Two.</span></p></p><p>Three.",
        "One.\nTwo.\nThree.",
    ),
    "scripts, comments and hidden text": (
        '<script>a="</p><p>x"</script><!-- <p>y</p> --><p hidden>z</p>'
        f'<p style="display: none">z</p>{BODY}<script>never closed',
        ARTICLE,
    ),
    "wrapper named after its sidebar": (
        f'<div class="has-sidebar">{BODY}</div>',
        ARTICLE,
    ),
    "page wrapped in a form": (
        f"<form><p>Search, here.</p><div><article>{BODY}<form>{COMMENTS_HTML}</form></article>"
        f"<div id=comments><article>{COMMENTS_HTML}</article></div></div></form>",
        ARTICLE,
    ),
    "article named by its topics": (
        f'<article class="tag-social-ads">{BODY}</article>',
        ARTICLE,
    ),
    "equal paths": ("<div class=a>Same.</div><div class=b>Same.</div>", "Same.\nSame."),
    "only furniture": (
        f'<nav>{MENU_HTML}</nav><div class="ad">Buy, now.</div>{MENU_HTML}',
        "",
    ),
    "very long": (BODY * 20_000, "\n".join([ARTICLE] * 20_000)),
    "very deep": (
        "<div><span>" * 30_000 + FIRST_PARAGRAPH + "</i></table>" * 30_000,
        FIRST_PARAGRAPH,
    ),
    "broken markup": (
        f"<p>{FIRST_PARAGRAPH} &#{'9' * 5_000};" + '<a b="' * 50_000,
        f"{FIRST_PARAGRAPH} �",
    ),
    "plain text": ("just words", "just words"),
    "empty": ("", ""),
    "null": (None, ""),
}


def pages(rows):
    return with_conflicting_columns(
        table("name string, html string, text string", rows)
    )


@pytest.fixture(scope="module")
def extracted(spark):
    result = extract_main_text(
        pages((name, html, "old") for name, (html, _) in PAGES.items())
    )
    return {row.name: row.text for row in result.collect()}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_extracted(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_preserves_all_rows_and_columns():
    duplicate_pages = pages([(None, BODY, None)] * 2)
    assert extract_main_text(duplicate_pages).columns == duplicate_pages.columns
    assert [row.text for row in extract_main_text(duplicate_pages).collect()] == [
        ARTICLE
    ] * 2
    assert extract_main_text(pages([])).isEmpty()
