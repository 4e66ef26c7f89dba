"""Main texts of invented pages."""

from __future__ import annotations

from sensorium.llm import html
from sensorium.llm.html import blocks, extract, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> --><div class="top ad">Buy <b>now</b></div>
<article><h1>One &amp; two</h1><p><b>Some  text<br>here &lt;b&gt; &am<p>More
text</p><div class="comments"><p>First!</p></div><form><p>Name</p></form>1 < 2</article><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE, set()) == "One & two\n\nSome text here <b> &am\n\nMore text\n\n1 < 2"
    assert main_text(None, set()) == main_text("<p> </p><nav>x", set()) == ""
    assert main_text("plain &eacute;", set()) == "plain é"


def test_names_of_the_page_itself_do_not_hide_its_text():
    for page in (
        '<body class="has-sidebar search"><p>Text</body>', '<main class="search-results search"><p>Text</main>',
        '<article class="post comments-open comments">Text</article>', '<div class="no-sidebar">Text</div>',
        '<form><div class="menu"><article><p>Text</p></article></div></form>', '<form><nav>Home</nav><main>Text</main></form>',
    ):
        assert main_text(page, set()) == "Text"
    comments = '<article>Text<div class="comments"><article>First!</article></div></article><div class="x sidebar">More</div>'
    assert main_text(comments, set()) == "Text"


def test_open_head_and_formulas_keep_their_text():
    head = "<html><head><meta charset=utf-8><title>No</title><style>p{}</style>"
    for rest in ("<body><p>Text</p></body></html>", "<p>Text", "</head><body><p>Text"):
        assert main_text(head + rest, set()) == "Text"
    assert blocks(head + "<body><p>Text")[1] == blocks(head + "</head><body><p>Text")[1]
    assert main_text("<article><p>If <math><mi>a</mi><mo>=</mo><mn>2</mn></math> then</p></article>", set()) == "If a=2 then"


def test_shared_blocks_are_template_where_no_element_marks_the_text(spark):
    page = lambda k: f"<body><div><p>Welcome to our site</p></div><div><p>Story {k}</p><p>common words</p></div><div>Contact us</div></body>" if k % 3 else f"<body><div><p>Welcome to our site</p></div><div><p>Story {k}</p></div><div>Contact us</div></body>"
    rows = [(k, f"https://A.example/{k}", page(k), "old") for k in range(12)] + [(1, "https://A.example/1", page(1), "old")]
    rows += [(20, "https://b.example/", page(1), None), (21, None, None, None), (22, "https://a.example/x", "", None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {(r.page_id, r.text) for r in extract(frame).collect()}
    want = {(k, f"Story {k}\n\ncommon words" if k % 3 else f"Story {k}") for k in range(12)}
    assert found == want | {(20, "Welcome to our site\n\nStory 1\n\ncommon words\n\nContact us"), (21, ""), (22, "")}
    assert extract(frame.limit(0)).count() == 0


def test_template_is_deduced_inside_articles_and_text_is_kept_outside(spark):
    page = lambda k: f"<body><article><p>Subscribe to read on</p><p>Card {k}</p></article><div><p>Body text {k}</p></div></body>"
    frame = spark.createDataFrame([(k, f"https://a.example/{k}", page(k)) for k in range(8)], "page_id long, url string, html string")
    assert {(r.page_id, r.text) for r in extract(frame).collect()} == {(k, f"Card {k}\n\nBody text {k}") for k in range(8)}


def test_each_type_of_page_has_its_own_template(spark, monkeypatch):
    kinds = ("<section><p>Recipe of the day</p></section>", "<ul><li>Ask the seller</ul>", '<div class="event"><p>Tickets at the door</p></div>')
    page = lambda k: f"<body>{kinds[k % 3]}<div><p>Story {k}</p></div></body>"
    frame = spark.createDataFrame([(k, f"https://a.example/{k}", page(k)) for k in range(18)], "page_id long, url string, html string")
    want = {(k, f"Story {k}") for k in range(18)}
    assert {(r.page_id, r.text) for r in extract(frame).collect()} == want
    monkeypatch.setattr(html, "SMALL", 1)
    assert {(r.page_id, r.text) for r in extract(frame).collect()} == want


def test_no_element_swallows_the_text_after_it():
    for odd in ("<svg-icon></svg-icon>", "<svg class=x />", "<svg>", "<title-card>", "<object-view></object-view>", "<svg><text>No</text></svg>", "<template><p>No</p></template>", "<object data=x>"):
        assert main_text(f"<article><p>A</p>{odd}<p>B</p></article>", set()) == "A\n\nB", odd


def test_headers_of_articles_and_forms_around_pages_are_no_surroundings():
    assert main_text('<header>Site</header><article><header class="header"><h1>Title</h1></header><p>Text</p></article>', set()) == "Title\n\nText"
    assert main_text("<form><nav><p>Home</p></nav><h1>Title</h1><p>Text</p><footer><p>Us</p></footer></form>", set()) == "Title\n\nText"
    assert main_text('<div class="cookie">Yes?</div><form><div class="menu">Home</div><p>Text</p></form>', set()) == "Text"
    assert main_text("<form><label>Name</label></form>", set()) == ""


def test_shared_headings_stay_above_text_and_nameless_menus_go(spark):
    page = lambda k: (
        "<body><div><ul><li>Home<li>Recipes</ul></div><div><h2>Popular</h2><p>Soup for all</p></div>"
        f"<article><h1>Dish {k}</h1><h2>Ingredients</h2><p>{k} eggs</p><h2>Method</h2><h3>Quick</h3><p>Stir {k} times</p></article></body>"
    )
    frame = spark.createDataFrame([(k, f"https://a.example/{k}", page(k)) for k in range(8)], "page_id long, url string, html string")
    want = {(k, f"Dish {k}\n\nIngredients\n\n{k} eggs\n\nMethod\n\nQuick\n\nStir {k} times") for k in range(8)}
    assert {(r.page_id, r.text) for r in extract(frame).collect()} == want
