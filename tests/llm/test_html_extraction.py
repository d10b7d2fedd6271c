"""Tests for wrapper inference and main text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from clickmill.llm.html_extraction import extract_main_text
from clickmill.llm.markup import TEXT_TAG, read_page
from clickmill.llm.wrappers import Wrapper
from tests.frames import make_df, collect_tuples
from tests.llm.corpora import random_text

PAGES_SCHEMA = "page_id long, url string, html string"

MENU = "<ul><li><a href=/a>Home</a><li><a href='/b?x=>'>{link}</a></ul>"
LAYOUTS = {
    "landmarks": f"""<!DOCTYPE html><title>{{title}}</title><script>a="</p>"</script>
        <header><h1>The Site</h1></header><nav>{MENU}</nav><div class=cookie-notice>{{advert}}</div>
        <main><article><header><h1>{{title}}</h1></header>{{body}}<div class="ad x">{{advert}}</div>
        <div class=tools>Print this page</div><form><label>Mail</label><input></form>
        <section id=comments>{{comments}}</section></article></main>
        <aside><article>{{advert}}</article></aside><!-- <p>no</p> --><footer>{{link}}""",
    "classes": f"""<form><div class=with-sidebar><div id=topMenu>{MENU}</div>
        <div class="story s-{{number}}"><h1>{{title}}</h1><div class=copy>{{body}}</div></div>
        <div class=sidebar>{{advert}}</div>
        <div class=comment-list>{{comments}}</div></div></form>""",
    "nameless": f"""<div>{MENU}</div><div><p>{random_text(0, 400)}</p></div>
        <div><h1>{{title}}</h1>{{body}}</div><div>{{advert}}</div><div>{{comments}}</div>
        <p>All rights reserved</p>""",
    "talkative": f"""<div class=qa>{MENU}</div><main><div class=qb><h1>{{title}}</h1>{{body}}{MENU}
        </div><div class=qc><h3>Replies</h3>{"{comments}" * 30}</div></main>
        <div class=qd>{{advert}}""",
    "table": f"<table><tr><td>{MENU}<td><h2>{{title}}</h2>{{body}}<td>{{advert}}<tr><td>Imprint",
}


def make_page(layout, page_number):
    """Return the HTML of a page in the given layout and its expected article text."""
    paragraphs = (
        random_text(100 * page_number + n + 50, 60) for n in range(page_number % 4 + 1)
    )
    blocks = [random_text(page_number + 1, 5), *paragraphs]
    comments = (random_text(n - page_number, 9) for n in range(page_number % 3))
    comments_html = "".join(
        f"<div><b>Reader</b><p>{comment}</div>" for comment in comments
    )
    source = LAYOUTS[layout].format(
        number=page_number,
        title=blocks[0],
        body="".join(f"<p>{block}</p>\n" for block in blocks[1:]),
        comments=comments_html,
        advert=random_text(7_000 + page_number, 12),
        link=random_text(8_000 + page_number, 3),
    )
    return source, "\n\n".join(blocks)


def extract_main_texts(*sources):
    pages = [read_page(source) for source in sources]
    wrapper = Wrapper(pages)
    return [wrapper.main_text(page) for page in pages]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    sources, articles = zip(
        *(make_page(layout, page_number) for page_number in range(6))
    )
    assert extract_main_texts(*sources) == list(articles)


def test_mismatches_become_optional_and_repeated_groups():
    sources = (
        "<h1>a</h1><dl><dt>b<dd>c</dl>",
        "<h1>d</h1><p>e<p>f<dl><dt>g<dd>h<dt>i<dd>j</dl>",
    )
    assert str(Wrapper(map(read_page, sources))).replace(TEXT_TAG, "_") == (
        "<html><h1>_</>(<p>_</>)*<dl>(<dt>_</><dd>_</>)+</></>"
    )


def test_wrapper_matches_every_aligned_page():
    def serialize(node):
        inner_markup = "".join(map(serialize, node.children))
        return TEXT_TAG if node.tag == TEXT_TAG else f"<{node.label}>{inner_markup}</>"

    rng = random.Random(4)
    for _ in range(1_500):
        sizes = rng.choices(range(7), k=rng.randrange(1, 4))
        class_lists = [rng.choices("abcde", k=size) for size in sizes]
        pages = [
            read_page("".join(f"<div class={name}></div>" for name in class_names))
            for class_names in class_lists
        ]
        pattern = str(Wrapper(pages))
        assert all(
            re.fullmatch(pattern, serialize(page)) for page in pages
        ), class_lists


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate():
    body = "<article><h1>Title</h1><blockquote>A long quotation</blockquote><p>{}</p></article>"
    for words in ("aaaa", "abcd"):
        texts = extract_main_texts(
            *(body.format(word) + f"<footer>{n}" for n, word in enumerate(words))
        )
        assert texts == [f"Title\n\nA long quotation\n\n{word}" for word in words]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<P>a &amp;amp; <I>b</I>c\n\t&#233;&lt;p&gt;<br>d", "a &amp; bc é<p> d"),
        ("<p>a<p><b>b<br><p>c", "a\n\nb\n\nc"),
        ("plain 1 < 2 text", "plain 1 < 2 text"),
        (
            "<p>a<span hidden>b</span><span class=ad>c</span></i></div>d<style>p{}",
            "a\n\nd",
        ),
        ("<nav>only a menu</nav><article></article><footer>and a footer", ""),
        ("<nav><li>menu<article><h1>a</h1><p>story</article>", "a\n\nstory"),
        ("<p>cut <a href='x", "cut"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
    ],
    ids="inline unclosed plain hidden no-article open-menu cut deep huge-reference".split(),
)
def test_extracts_text_from_malformed_and_standalone_pages(source, text):
    assert extract_main_texts(source) == [text]


def test_extracts_every_article_for_skewed_small_and_missing_hosts(spark):
    pages_per_host = {"nameless": 300, "table": 5, "classes": 1}
    page_keys = (
        (host, n)
        for host, num_pages in pages_per_host.items()
        for n in range(num_pages)
    )
    rows = [
        (n, f"http://{host}.test/{n}", *make_page(host, n)) for host, n in page_keys
    ]
    long_text = random_text(1, 200_000)
    rows += [rows[0], (None, None, None, ""), (1, "", "", "")]
    rows.append((2, None, f"<p>{long_text}", long_text))
    pages_df = make_df(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    clashing_df = pages_df.withColumns(
        {name: lit(1) for name in ("host", "text", "size", "slices")}
    )
    expected = Counter((page_id, url, text) for page_id, url, _, text in rows)
    assert Counter(collect_tuples(extract_main_text(clashing_df))) == expected
    assert collect_tuples(extract_main_text(make_df(spark, PAGES_SCHEMA, []))) == []
