"""Page text on pages made up for these tests, and tree matching against its plain recursive form."""

from __future__ import annotations

import os
import random
import time

from basketlens.llm.page_text import Node, aligned, blocks, main_text, page_text_job, page_texts, page_tree

SCHEMA = "page_id long, url string, html string, text string"


def _words(k: int, n: int = 40) -> str:
    return " ".join(f"story{k}word{i}" for i in range(n)) + "."


def _texts(spark, pages):
    rows = [(k, url, page, "x") for k, (url, page) in enumerate(pages)]
    return {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_matching_equals_the_recursive_definition():
    pick = random.Random(2)

    def tree(depth):
        if depth == 0 or pick.random() < 0.3:
            return Node("#text", text="t", name=pick.randint(1, 3))
        node = Node(pick.choice("ab"))
        node.children = [tree(depth - 1) for _ in range(pick.randint(0, 4))]
        return node

    def best(a, b):
        if a.tag != b.tag:
            return 0
        rows = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
        for i, x in enumerate(a.children, 1):
            for j, y in enumerate(b.children, 1):
                rows[i][j] = max(rows[i - 1][j], rows[i][j - 1], rows[i - 1][j - 1] + best(x, y))
        return 1 + rows[-1][-1] + (a.text is not None and a.name == b.name)

    for _ in range(300):
        a, b = Node("r"), Node("r")
        a.children, b.children = ([tree(3) for _ in range(pick.randint(1, 4))] for _ in "ab")
        score, pairs = aligned(a, b)
        assert score == best(a, b)
        assert 1 + sum(1 + (x.name == y.name) for x, y in pairs) <= score
        order = [[id(n) for n, *_ in blocks(root)] for root in (a, b)]
        places = sorted((order[0].index(id(x)), order[1].index(id(y))) for x, y in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(places, places[1:]))


def test_long_lists_are_aligned_like_short_ones():
    """Items added in front and in the middle of over a thousand others don't shift the rest."""
    items = [f"<li>item {k}</li>" for k in range(1200)]
    longer = ["<li>new</li>", *items[:600], "<li>newer</li>", *items[600:]]
    score, pairs = aligned(page_tree("".join(longer)), page_tree("".join(items)))
    assert [a.text for a, _ in pairs] == [b.text for _, b in pairs] == [f"item {k}" for k in range(1200)]
    assert score == 1 + 3 * 1200


def test_template_without_any_marks(spark):
    """Two pages of plain divs: menu and legal text stay the same, the longer legal text included."""
    legal = "All trademarks belong to their owners. " * 40
    page = "<body><div><div>Home</div><div>About us</div></div><div><h2>Title {k}</h2><div>{text}</div></div><div>{legal}</div>"
    got = _texts(spark, [("https://a.example/1", page.format(k=1, text=_words(1, 90), legal=legal)),
                         ("https://a.example/2", page.format(k=2, text=_words(2, 95), legal=legal)),
                         ("https://b.example/2", page.format(k=3, text="alone", legal="Terms"))])
    assert got == {0: f"Title 1\n{_words(1, 90)}", 1: f"Title 2\n{_words(2, 95)}", 2: "Home\nAbout us\nTitle 3\nalone\nTerms"}


def test_ordinary_class_names_keep_their_text(spark):
    story = _words(7)
    pages = [f'<body class="post has-sidebar"><p>{story}</p>',
             f'<article><h1>T</h1><section class="related-work"><p>{story}</p></section><p class="share-price">5 up</p></article>',
             f"<div><p>{story}</p><p>{story}</p></div><article>Teaser</article>",
             f'<form id="aspnetForm"><nav>Menu</nav><h1>T</h1><p>{story}</p></form>',
             f'<div class="content-sidebar"><h1>T</h1><div>{story}</div></div><div class="sidebar"><article>Teaser</article></div>',
             f'<article><h1>T</h1>{story}<div id="comments"><article class="comment">First! {story} {story}</article></div></article>',
             f'<p title="a > b">{story}</p><div class="ad-slot">Buy</div><div class="cookie-notice">We bake</div>']
    got = _texts(spark, [(f"https://{k}.example/", page) for k, page in enumerate(pages)])
    assert got == {0: story, 1: f"T\n{story}\n5 up", 2: f"{story}\n{story}\nTeaser", 3: f"T\n{story}", 4: f"T\n{story}", 5: f"T\n{story}", 6: story}


def test_copies_are_no_template(spark):
    """Many copies of one page, repeated rows included, keep their text."""
    page = f"<div>Menu</div><div><p>{_words(1)}</p><p>{_words(2)}</p></div>"
    got = _texts(spark, [("https://a.example/", page)] * 6 + [("https://a.example/7", page.replace("Menu", "menu"))])
    assert {got[k] for k in range(6)} == {f"Menu\n{_words(1)}\n{_words(2)}"}


def test_hostile_markup_takes_little_time(spark):
    pages = ["<div>" * 5000 + "deep" + "</div>" * 5000, "<a " * 20_000, '<a title="' * 20_000, "<!" * 20_000, "<b>" * 20_000 + "<h2></h2>" * 20_000,
             "<p>x" * 30_000]
    start = time.monotonic()
    trees = [page_tree(p) for p in pages]
    assert main_text(trees[0]) == "deep" and main_text(trees[5]).count("\n") == 29_999
    assert len(aligned(trees[5], page_tree(pages[5]))[1]) == 30_000
    assert time.monotonic() - start < 30
    got = _texts(spark, [("https://a.example/", p) for p in (*pages, None, "")])
    assert got[0] == "deep" and got[6] == got[7] == ""


def test_marked_articles_are_found_whole(spark, data_root):
    """Where every page has one article element and no comments, its blocks are the answer."""
    folder = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in page_text_job(spark, folder).collect():
        article = pages[row.page_id].partition("<article>")[2].partition("</article>")[0]
        assert row.text == main_text(page_tree(f"<main>{article}</main>")) and row.n_chars == len(row.text)
