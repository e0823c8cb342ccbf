from __future__ import annotations

import random

import pytest

from quarry.llm import main_text, queries


def page(article, notice="", around="", title="Site"):
    """A page made up for the test, with all that a site puts around an article."""
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t='</p>';</script></head><body class='with-sidebar'>"
        f"<header><h2>{title}</h2></header><nav><ul><li><a href='/'>Home</a><li><a href='/b'>More</a></ul></nav>{notice}{around}{article}"
        "<div id='comments'><article><p>First!</p></article></div><form>Search <input> <button>Go</button></form><footer>&copy; Site</footer>"
    )


def texts(spark, pages):
    df = spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in main_text.with_main_text(df).orderBy("page_id").collect()]


def test_markup_references_and_white_space(spark):
    pages = [
        ("http://a.example/1", page("<article><header><h1>A &amp; B</h1></header><p>one\n  <b>two</b>&nbsp;<i>th</i>ree<br>four<script>x</script><p>f&eacute;&#33;</article>")),
        ("http://a.example/2", page("<div><p>no <span>article</span></p><aside>beside</aside>loose</div>")),
        ("not a url", "<p>half a page &lt;b&gt; &am"),
        (None, None),
        ("http://b.example", ""),
        ("http://b.example", "<nav>only a menu</nav>"),
        ("http://b.example", "x" * 300_000 + "<p>" * 2000),
    ]
    assert texts(spark, pages) == ["A & B one two three four fé!", "no article loose", "half a page <b> &am", "", "", "", "x" * 300_000]


def test_texts_of_the_template_go(spark):
    rng = random.Random(2)
    bodies = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(60)) for _ in range(30)]
    notice = "<div class='x1'>This site is for adults.</div>"
    different = [("http://one.example/%d" % i, page(f"<div><p>{b}</p><p>shared by two</p></div>" if i < 2 else f"<div><p>{b}</p></div>", notice)) for i, b in enumerate(bodies)]
    copies = [("http://two.example/%d" % i, page("<div><p>%s</p></div>" % bodies[0])) for i in range(20)]
    few = [("http://three.example/%d" % i, page(f"<div><p>{b}</p></div>", notice)) for i, b in enumerate(bodies[:3])]
    found = texts(spark, different + copies + few)
    assert found[:30] == [b + " shared by two" if i < 2 else b for i, b in enumerate(bodies)]
    assert found[30:50] == bodies[:1] * 20
    assert found[50:] == [f"This site is for adults. {b}" for b in bodies[:3]]


@pytest.mark.parametrize("rows", [[], [(1, "http://a.example", "<article>é 漢</article>", "own")] * 2])
def test_page_table(spark, scratch, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    df.write.parquet(f"{scratch}/pages.parquet")
    found = queries.page_texts(spark, scratch)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert found.collect() == [(1, "http://a.example", "é 漢", 3)] * len(rows)
