from itertools import product

import pytest

from feedline.llm.main_text import PageModel, Tree, extract, labelled_pages, main_text, marginals, train

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>no";</script></head><body>
<nav><ul><li><a href="/a">Menu one</a><li><a href="/b">Menu two</a></ul></nav><div class="ad">Buy this now.</div>
<article><h1>Cats &amp; dogs</h1><p>The first   paragraph has <b>bold</b> words,<br>and a second line &#8364;5.
<p>The second one is not closed, which is fine.</article><div id="comments"><p>A reader says hello to all.</p></div>
<form>Your name</form><footer>&copy; us. All rights reserved.</footer></body></html>"""
TEXT = "Cats & dogs\nThe first paragraph has bold words, and a second line €5.\nThe second one is not closed, which is fine."


def test_made_up_page():
    for model in (train([]), train([(PAGE, TEXT)] * 20)):
        assert main_text(PAGE, model) == TEXT


@pytest.mark.parametrize("start, end", [
    ('<div class="page-with-sidebar">', "</div>"), ('<div class="ad-free-layout"><div>', "</div></div>"), ('<div class="sidebar-layout">', "</div>"),
    ("<a name=top>", ""), ('<div id="header-and-content"><main>', "</main></div>")])
def test_a_wrapper_does_not_hide_the_article(start, end):
    page = PAGE.replace("<article>", f"{start}<article>").replace("</article>", f"</article>{end}")
    assert main_text(page, train([(PAGE, TEXT)] * 20)) == TEXT


def test_articles_of_readers_are_no_content():
    page = PAGE.replace("<p>A reader says hello to all.</p>", "<article><p>A reader says hello to all.</p></article>")
    assert main_text(page, train([(PAGE, TEXT)] * 20)) == TEXT


def test_marginals_match_the_sum_over_all_states():
    tree = Tree("<div><p>one two.</p><ul><li>three</li></ul></div><aside>four</aside>")
    model = train([(PAGE, TEXT)])
    total, content = 0.0, [0.0] * len(tree.parents)
    for states in product((0, 1), repeat=len(tree.parents)):
        weight = 1.0
        for i, state in enumerate(states):
            odds = 2.718281828459045 ** sum(model.looks.get(x, 0.0) for x in tree.looks[i])
            weight *= (odds if state else 1) / (1 + odds)
            if i:
                chance = model.child[states[tree.parents[i]]]
                weight *= chance if state else 1 - chance
        total += weight
        content = [c + weight * s for c, s in zip(content, states)]
    assert marginals(tree, model) == pytest.approx([c / total for c in content])


def test_odd_pages(spark):
    pages = [None, "", " ", "<", "<p>", "plain words only, no tags at all.", "</div></p>text here.", "<script>never closed", "&am &amp"]
    rows = [(i, None, page, 7) for i, page in enumerate(pages)]
    result = {r.page_id: r for r in extract(
        spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int"), train([])).collect()}
    assert len(result) == len(pages)
    assert [result[i].text for i in (0, 1, 2, 4, 7)] == [""] * 5
    assert result[5].text == pages[5] and result[5].n_chars == len(pages[5])
    assert isinstance(train([]), PageModel)


def test_pages_of_one_address_are_sampled_one_by_one(spark):
    pages = spark.range(2000).selectExpr("id as page_id", "'http://made-up.example/7' as url", "'<p>text</p>' as html")
    docs = spark.createDataFrame([(7, "text")], "doc_id bigint, text string")
    assert 50 < len(labelled_pages(pages, docs, 100)) < 200
