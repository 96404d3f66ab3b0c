"""Main text of small made-up pages."""

from __future__ import annotations

from tidewater.llm.web_text import extract_main_text


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' as host", "'y' as template")
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_article_without_furniture(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<p>four<form>Name</form><div class=comments>Nice</div></article><footer>(c)</footer>"
    )
    assert texts(spark, [(1, "http://a/1", page), (2, None, None), (3, "http://a/3", ""), (4, "u", page + "<p")]) == {
        1: "A & B one two three four", 2: "", 3: "", 4: "A & B one two three four"
    }


def test_strings_that_a_host_repeats_belong_to_its_template(spark):
    rows = [(i, f"http://b/{i}", f"<body><div>Welcome to b</div><div><p>Story {i}</p></div><div>Call us</div></body>") for i in range(5)]
    assert texts(spark, rows) == {i: f"Story {i}" for i in range(5)}


def test_class_names_reject_only_whole_names_and_never_an_article(spark):
    names = ["post no-sidebar", "has-comments", "category-social", "comments"]
    rows = [(i, f"http://c{i}/", f"<body class='menu'><article class='{n}'><div class='entry-header'><h1>Head</h1></div>"
             "<div class='header'>Line</div><p>Text</p><div class='box share'>Share</div></article>") for i, n in enumerate(names)]
    assert texts(spark, rows) == dict.fromkeys(range(4), "Head Line Text")
    assert texts(spark, [(1, "http://d/", "<body class='has-menu menu'><p>Text</p><div id=footer>End</div>")]) == {1: "Text"}


def test_lines_that_a_host_repeats_inside_its_articles_belong_to_its_template(spark):
    page = "<body><article><h1>Title {0}</h1><p>Story <b>{0}</b> and more</p><p>Tell <a>your friends</a></p></article></body>"
    rows = [(i, f"http://e/{i}", page.format(i)) for i in range(5)]
    copies = [(i, f"http://f/{i}", page.format("x")) for i in range(5, 9)]
    expected = {i: f"Title {i} Story {i} and more" for i in range(5)}
    assert texts(spark, rows + copies) == expected | dict.fromkeys(range(5, 9), "Title x Story x and more")


def test_headings_and_plain_lines_of_an_article_stay_however_many_pages_repeat_them(spark):
    page = "<body><article><h1>Cake {0}</h1><h2>Ingredients</h2><p>Flour {0}<h2><a href='#m'>Method</a></h2><p>Stir well.</p><p>Bake {0}</p></article></body>"
    rows = [(n * 10 + i, f"http://g{n}/{i}", page.format(i)) for n in (1, 2, 6) for i in range(n)]
    assert texts(spark, rows) == {i: f"Cake {i % 10} Ingredients Flour {i % 10} Method Stir well. Bake {i % 10}" for i, *_ in rows}
