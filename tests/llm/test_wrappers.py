"""Main text of pages that the test makes up, where what is main text is known block by block."""

import random

import pytest

from tillroll.llm.wrappers import extract_text


def texts(spark, pages, url="https://a.example/x"):
    rows = [(i, url, page) for i, page in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r.page_id: r.text for r in found}


@pytest.mark.parametrize("page, text", [
    ('<main class="site-content no-sidebar"><p>All of the text.', "All of the text."),
    ('<article><h2 class="section-header">Methods</h2><p>We count.</p></article>', "Methods\nWe count."),
    ('<article><p>See <a href="/paper?id=related-work">this paper</a>.</p></article>', "See this paper."),
    ("<p title=don't>One text that's here</p>", "One text that's here"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after</p>", "deep\nafter"),
    ("<b>" * 3000 + "never closed", "never closed"),
    ("", ""),
    (None, ""),
])
def test_single_pages(spark, page, text):
    assert texts(spark, [page]) == {0: text}


def test_made_up_pages_give_back_their_blocks(spark):
    rng = random.Random(5)
    words = "river stone & cloud table green seven paper".split()
    pages, expected = [], {}
    for i in range(60):
        html, kept = ["<html><body><nav><a href='/'>Home</a></nav><div class=page>"], []
        for _ in range(rng.randint(1, 12)):
            block = " ".join(rng.choices(words, k=rng.randint(3, 15)))
            kind = rng.choice(["p", "h2", "li", "ad", "script", "comments"])
            marked_up = block.replace("&", "&amp;").replace(" green ", " <em>green</em>\n ")
            if kind in ("p", "h2", "li"):
                kept.append(block)
                html.append(f"<{kind}>{marked_up}</{kind}>")
            elif kind == "script":
                html.append(f"<script>var x = '<p>{block}</p>'</script>")
            else:
                html.append(f"<div class='{kind}'><p>{marked_up}</p></div>")
        pages.append("".join(html) + "</div><footer>All rights</footer></body></html>")
        expected[i] = "\n".join(kept)
    assert texts(spark, pages) == expected


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    page = "<div class=story><p>Story {}</p></div><div class=box>Open from nine to five</div>"
    assert texts(spark, [page.format(i) for i in range(5)]) == {i: f"Story {i}" for i in range(5)}
    # copies of one page don't tell both apart, so nothing goes
    assert set(texts(spark, [page.format(1)] * 5).values()) == {"Story 1\nOpen from nine to five"}


def test_repeated_rows_extra_columns_and_empty_tables(spark):
    rows = [(1, None, "<p>a</p>", "x", "y")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string")
    assert [r.text for r in extract_text(pages).collect()] == ["a", "a"]
    assert extract_text(pages.limit(0)).count() == 0
