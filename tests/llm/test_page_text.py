import pytest

from pastcast.llm.page_text import align, article_path, article_paths, extract, main_text, packed, page_expression, unpacked

PAGE = (
    "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu<li>Two</ul></nav>"
    "<div class='cookie-notice'>We use cookies</div><div class=wrap>{before}<div id=story-text><h2>Head</h2>{body}</div>"
    "<div class='comments'><p>Reader</p></div></div><!-- x --><footer>&copy; us</footer>"
)


def test_main_text_of_a_template(spark):
    pages = [
        (1, "http://a.b/1", PAGE.format(before="", body="<p>One <b>tw</b>o<br>x<p>Three  &amp; &lt;four"), 0),
        (2, "http://A.b/2", PAGE.format(before="<div class=ad>Buy</div>", body="<p>Só<ul><li>i<li>ii</ul>"), 0),
        (3, None, None, 0),
        (4, "http://c.d", "plain  text", 0),
    ]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string, host int")).collect()
    texts = {r.page_id: r.text for r in rows}
    assert texts == {1: "Head One two x Three & <four", 2: "Head Só i ii", 3: "", 4: "plain text"}
    assert all(r.n_chars == len(r.text) for r in rows)


def test_alignment_makes_optional_and_repeated_groups():
    a, b = (page_expression(f"<article><h1>x</h1>{p}</article>") for p in ("<p>1<p>2", "<div>d</div><p>1"))
    wrapper = align(a, b)
    assert [(x[0], x[1]) for x in wrapper[0][2]] == [("h1", ""), ("div", "?"), ("p", "+")]
    assert article_path(wrapper) == ["article"]


def test_an_element_around_or_in_the_article_is_not_dropped_for_part_of_its_name():
    pages = {
        "<div class='content has-sidebar'><div class=sidebar>x</div><article><p>One</article></div>": "One",
        "<article><div class='elementor-widget-container'><p>One</div><div class='widget'>x</div></article>": "One",
        "<nav>x</nav><form id=page><div class='sidebar'><article><p>One</article></div></form>": "One",
    }
    assert {p: extract(p, [article_path(page_expression(p))]) for p in pages} == pages


def test_common_text_is_template_and_each_page_has_its_own_article(spark):
    menu = "<div class=top><p>Home</p><p>News</p><p>Shop</p></div><div class=low>All rights</div>"
    texts = {k: f"<body>{menu}<div class=x><p>One {k}</p><p>Two {k}</p></div></body>" for k in range(6)}
    texts |= {10: f"<body>{menu}<article><p>Other</p></article></body>", 11: f"<body>{menu}Bare</body>"}
    pages = spark.createDataFrame([(k, "http://a.b/", p) for k, p in texts.items()], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found == {k: f"One {k} Two {k}" for k in range(6)} | {10: "Other", 11: "Bare"}


def text_of(page: str) -> str:
    return extract(page, article_paths(page_expression(page)))


def test_pages_nested_deeper_than_calls(spark):
    items = "<ul>" + "".join(f"<li><p>item{k}" for k in range(700)) + "</ul>"
    deep = "<div>" * 1500 + "<p>inner</p>" + "text</div>" * 1500
    pages = spark.createDataFrame([(1, "http://a.b/", items), (2, "http://a.b/", deep), (3, "http://a.b/", deep + "<p>more")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found[1] == " ".join(f"item{k}" for k in range(700))
    assert found[2].startswith("inner text text") and found[2].count("text") == 1500
    expression = page_expression(deep)
    assert packed(unpacked(packed(expression))) == packed(expression)


def test_a_quote_opens_a_value_only_after_an_equals_sign():
    assert text_of("<p title=it's>One</p><p>Two</p><p>don't stop</p>") == "One Two don't stop"
    assert text_of("<p title = 'a > b' class=\"x>y\">One</p><p '>Two</p>") == "One Two"


@pytest.mark.parametrize("name", ["ad-slot", "share-buttons", "comment-list", "related-posts", "newsletter-signup", "cookie-consent"])
def test_parts_inside_an_article_are_left_out(name):
    assert text_of(f"<article><p>One</p><div class='{name}'><p>x</p></div><p>Two</p></article>") == "One Two"
