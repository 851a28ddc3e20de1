import time

import pytest

from orderlens.llm.html_text import extract, main_text

LONG = "This paragraph is long enough to stand out from menus and other short pieces of the page."


@pytest.mark.parametrize(
    "html,text",
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<script>var a='<p>no</p>'</script><style>p{}</style>", ""),
        (f"<body><nav><a>Home</a></nav><article><h1>A  title</h1><p>{LONG}<br>More<p>Ok.</article><footer>x</footer>",
         f"A title\n{LONG} More\nOk."),
        (f"<div class='side sidebar'>no</div><main><p>{LONG}</p><div id=comments><p>{LONG}</p></div></main>", LONG),
        (f"<article><p><b>Open bold <i>{LONG}</p><aside>no</aside><form>no</form><p>Fin&eacute;&#33;</article>after",
         f"Open bold {LONG}\nFiné!"),
        (f"<article><header><h1>Head</h1></header><section><p>{LONG}</section><section>b</section></article>",
         f"Head\n{LONG}\nb"),
        (f"<p class='ad'>Buy this<p>{LONG}</p><ul><li>one<li>two</ul>", f"{LONG}\none\ntwo"),
        (f"<p>a <span class=ad>no</span> b {LONG}</p></div></span>", f"a b {LONG}"),
        (f"<p>{LONG}</p><!-- gone --><p>cut off <", f"{LONG}\ncut off <"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


MENU = "<div class=top><a href=/>Home</a> <a href=/a>About us</a></div>"


@pytest.mark.parametrize(
    "html,text",
    [
        # names that tell how a page is laid out
        (f"<div class='has-sidebar'><h1>T</h1><p>{LONG}</div>", f"T\n{LONG}"),
        (f"<article class='post comments-open'><p>{LONG}</p><p>End.</p></article>", f"{LONG}\nEnd."),
        # the article stands in a box with a doubtful name, or in a form around the whole page
        (f"<div id=widget><article><p>{LONG}</article></div><div class=comments><p>Nice!</div>", LONG),
        (f"<form><div><h1>T</h1><p>{LONG}</div></form>", f"T\n{LONG}"),
        # reader comments stay out even if they are longer than the article
        (f"<article><p>{LONG}</article><div class=comments>{f'<p>{LONG}' * 9}</div>", LONG),
        (f"<div><h1>T</h1><p>{LONG}</div><div class=comments>{f'<p>{LONG}' * 9}</div>", f"T\n{LONG}"),
        # without an article element the clusters of rich lines choose the boxes
        (f"{MENU}<div><h1>Title</h1><p>{LONG}<p>{LONG}<p>Short.</div><ul><li><a>x</a><li><a>y</a></ul>",
         f"Title\n{LONG}\n{LONG}\nShort."),
        # sections and comments that browsers skip
        (f"<p>{LONG}<![if x]> a<![x y]> b<![CDATA[c]]> d<!-- > e --!> f", f"{LONG} a b d f"),
    ],
)
def test_main_text_of_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<i>", "<i><p>", "<div>", "<b></p>", "<![x", "<!--", "<li><i>"])
def test_time_grows_with_the_length_of_a_page(piece):
    start = time.process_time()
    main_text(piece * 100_000 + LONG)
    assert time.process_time() - start < 20


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, "u", "<p>a</p>" * 50_000, "x"), (None, "u", "<p>\u00a0</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract(pages).collect()
    assert [(r.page_id, r.url, len(r.text)) for r in found] == [(1, None, 0), (1, "u", 99_999), (None, "u", 0)]
    assert extract(pages.limit(0)).count() == 0
