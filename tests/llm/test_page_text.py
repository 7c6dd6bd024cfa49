"""Articles keep all their text whatever its elements are called; what stands beside them goes.  All pages are made up."""

from __future__ import annotations

import os
import re
import time
from html import unescape

import pytest

from tillbook.llm.page_text import main_text, page_texts

STORY = "<p>A paragraph of the story that is long enough to count as text.</p>"
PARTS = [
    "<p class='share-price'>The share price rose by a tenth on Monday.</p>",
    "<h1 class='banner-title'>A title</h1>",
    "<h2 id='notice-period'>Notice period</h2>",
    "<h2 id='reviews'>Reviews</h2>",
    "<h3 id='social-effects'>Social effects</h3>",
    "<section id='social-effects'><h2>Social effects</h2><p>They were large.</p></section>",
    "<ul><li id='menu'>First point</li><li class='widget-size'>Second point</li></ul>",
]
BESIDE = [
    "<div class='comments-area'><p>I disagree with every word of it.</p></div>",
    "<section id='comments'><p>First!</p></section>",
    "<div class='social-share'><a href='x'>Tell your friends</a></div>",
    "<p class='ad'>Buy this now.</p>",
    "<aside>See also</aside>",
    "<nav><ul><li><a href='/'>Home</a></li></ul></nav>",
]


def plain(html):
    return [" ".join(unescape(re.sub("<[^>]+>", " ", block)).split()) for block in re.findall("<(?:p|h.|li)[ >].*?</(?:p|h.|li)>", html)]


@pytest.mark.parametrize("wrapper", ["<body><article>{}</article>", "<body><div id='top'><p>Site</p></div><div><div>{}</div></div>"])
@pytest.mark.parametrize("part", PARTS)
def test_names_of_text_hide_nothing(wrapper, part):
    article = STORY * 2 + part + STORY * 2
    assert main_text(wrapper.format(article)).split("\n") == plain(article)


@pytest.mark.parametrize("part", BESIDE)
def test_menus_comments_and_adverts_go(part):
    article = STORY * 2
    assert main_text(f"<body><article>{article}{part}{article}</article>").split("\n") == plain(article * 2)


def test_links_count_however_deep_their_text_stands():
    deep = "<a href='x'>" + "<span><b><i><em><u>" * 2 + "A long list of other stories on this site, one after another" + "</u></em></i></b></span>" * 2 + "</a>"
    menu = "<div>" + f"<div>{deep}</div>" * 12 + "</div>"
    assert main_text(f"<body>{menu}<div>{STORY * 3}</div>").split("\n") == plain(STORY * 3)


def test_unmatched_end_tags_take_little_time():
    start = time.process_time()
    assert main_text("<body><p>" + "<b>x" * 20_000 + "</i>" * 20_000) == "x" * 20_000
    assert time.process_time() - start < 5


def test_articles_of_stored_pages(spark, data_root):
    """Every stored page marks its article, so a plain pattern finds the same words."""
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    for row in page_texts(pages).join(pages.select("page_id", "html"), "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        article = re.sub("<div class=.*?</div>", " ", article, flags=re.S)
        assert row.text.split() == unescape(re.sub("<[^>]*>", " ", article)).split()


def test_empty_tables_and_clashing_columns(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    assert page_texts(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, None, None, "old", "x"), (1, "u", STORY, None, None)]
    assert sorted(r.n_chars for r in page_texts(spark.createDataFrame(rows, schema)).collect()) == [0, len(plain(STORY)[0])]
