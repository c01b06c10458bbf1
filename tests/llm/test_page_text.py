"""The article comes out whole and nothing else does."""

import html
import re

from pyspark.sql import functions as F

from marketframe.llm.page_text import extract, main_text

# A made-up page without an article element.
PAGE = """<html><head><title>Site</title><style>p{}</style></head><body><div class="header">Top</div><ul id="menu"><li>Home</li></ul>
<h1>Fish &amp; chips</h1><p>One  long <b>para</b>graph of text<br>about fish.<div class="ad">Buy <div>now</div></div><p>Another one, about chips.
<form>Mail <input></form><div class='user-comments'><p>First!</p></div><footer>&copy; us</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_page_without_an_article_element():
    assert main_text(PAGE) == "Fish & chips\nOne long paragraph of text about fish.\nAnother one, about chips."


def test_parts_of_an_article_named_after_their_titles_stay():
    # A made-up article.
    page = """<article><h2 id="social-history">Social history</h2><section id="related-work"><p>Earlier books.</p></section>
        <div class="notice-period"><p>Three months.</p></div><div class="related-posts"><a href="/x">Read this</a></div>
        <div class="share">Share it</div></article>"""
    assert main_text(page) == "Social history\nEarlier books.\nThree months."
    assert main_text('<p>Text</p><section id="comments">First!</section><section id="related-work">Books</section>') == "Text\nBooks"


def test_titles_and_last_paragraphs_stay_with_and_without_an_article_element():
    # A made-up page: gaps of nested tags, a share box after the title, an advert before a short last paragraph, a menu without a name.
    menu = "<div>" + "".join(f"<p><a href='/{i}'>Section {i}</a></p>" for i in range(5)) + "</div>"
    body = ("<header><p>By Ann</p></header><h1><a href='/self'>Title</a></h1><div class='share'>Share</div><div><div><div><p>" + "long text " * 200
            + "</p></div></div></div><div class='ad'>Buy</div><p>The end.</p><p><a href='/source'>Source</a></p>")
    kept = ["Title", ("long text " * 200).strip(), "The end.", "Source"]
    assert main_text(f"{menu}{body}<p>Us</p>{menu}").split("\n") == [*kept, "Us"]
    assert main_text(f"{menu}<article>{body}</article>{menu}").split("\n") == ["By Ann", *kept]


def test_repeated_rows_clashing_names_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (2, None, "y")], "page_id long, html string, text string")
    got = pages.withColumn("main", extract(F.col("html")))
    assert sorted(tuple(r) for r in got.select("page_id", "text", "main").collect()) == [(1, "x", "a"), (1, "x", "a"), (2, "y", "")]
    assert got.where("page_id > 2").count() == 0


def test_odd_pages():
    assert main_text("") == main_text("<p></p>") == main_text("<!-- never closed <p>x</p>") == ""
    assert main_text("plain text < markup") == "plain text < markup"
    assert main_text("<div class=ad>one<p>two</p>") == "two"
    assert len(main_text("<article>" + "<p>word</p>" * 50000)) == 5 * 50000 - 1


def test_articles_of_the_sample_pages(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    for row in pages.select("html", extract(F.col("html")).alias("text")).collect():
        article = re.search("<article>(.*?)</article>", row.html, re.DOTALL)[1].replace("<br>", " ")
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert row.text == "\n".join(b for b in blocks if b)
