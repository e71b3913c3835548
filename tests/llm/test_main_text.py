import pytest

from mulewatch.llm.main_text import extract

#: Made-up prose.
LINES = [f"Paragraph {i} tells, at some length, what happened on day {i}; it goes on, and ends here." for i in range(10)]
LONG = "".join(f"<p>{x}</p>" for x in LINES)
MENU = "<nav><a href='/a'>Home</a> <a href='/b'>News</a></nav>"


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><div>{}</div><p>End.</p></article>",
    "<article><section><h1>Title</h1>{}</section><section><p>End.</p></section></article>",
    "<main><h1>Title</h1><article>{}</article><div>End.</div></main>",
    "<div><h1>Title</h1><div>{}</div><div>End.</div></div>",
    "<div><ul><li><a>One page</a><li><a>Two pages</a><li><a>More pages</a></ul></div><h1>Title</h1><div>{}</div><p>End.</p>",
])
def test_all_parts_of_an_article_stay(page):
    html = f"<body>{MENU}{page.format(LONG)}<footer>All rights reserved.</footer></body>"
    assert extract(html).split("\n") == ["Title", *LINES, "End."]


@pytest.mark.parametrize("name", ["site no-sidebar", "content with-sidebar", "elementor-widget-container", "sidebar", "page social"])
@pytest.mark.parametrize("tag", ["article", "div", "main"])
def test_names_of_wrappers_do_not_discard_the_article(name, tag):
    html = f"<body>{MENU}<div class='{name}'><{tag}>{LONG}</{tag}><div class='sidebar'><p>Other news.</p></div></div></body>"
    assert extract(html).split("\n") == LINES


def test_short_article_in_a_named_wrapper_beside_comments():
    comments = f"<div class='comments'>{LONG}</div>"
    html = f"<body><div class='row sidebar'><article><p>One short text.</p></article></div>{comments}</body>"
    assert extract(html).startswith("One short text.")
    parts = "".join(f"<div class='elementor-widget'><p>{x}</p></div>" for x in LINES)
    assert extract(f"<body>{parts}</body>").split("\n") == LINES


def test_furniture_and_empty_pages():
    assert extract("") == extract("<body><nav>Home</nav></body>") == ""
    html = f"<article>{LONG}<div class='comments'><article><p>Nice.</p></article></div><p>A <span class='share'>Share</span>b</p></article>"
    assert extract(html).split("\n") == [*LINES, "A b"]
