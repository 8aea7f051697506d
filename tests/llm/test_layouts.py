"""Main text of hand-made pages of many layouts (all made up for the tests)."""

import pytest

from effcast.llm.webpage import main_text

LONG = " ".join(["Many words that nobody came for, again and again."] * 12)
ONE = "The river rose two metres overnight, and the old bridge was closed to all traffic."
TWO = "Engineers expect to open one lane by Friday if the weather holds."
ARTICLE = f"<h1>Bridge closed</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Bridge closed\n{ONE}\n{TWO}"

LAYOUTS = {
    "long footer": f"<body><div>{ARTICLE}</div><footer>{LONG}</footer></body>",
    "long sidebar": f"<body><div class=sidebar><p>{LONG}</p></div><div>{ARTICLE}</div></body>",
    "long advert": f"<body><article>{ARTICLE}<div class='ad-slot-300'>{LONG}</div></article></body>",
    "long notice in the middle": f"<div><h1>Bridge closed</h1><p>{ONE}</p><div role=dialog class=newsletter-box>{LONG}</div><p>{TWO}</p></div>",
    "form around the page": f"<body><form id=aspnetForm><div class=menu-bar><a>Home</a></div><div>{ARTICLE}</div><div id=footer>{LONG[:200]}</div></form></body>",
    "link before a wrapping form": f"<body><a href=#c>Skip to content</a><form><div id=c>{ARTICLE}</div></form></body>",
    "marked element around main": f"<div class='page-with-sidebar modal'><nav>{LONG}</nav><main>{ARTICLE}</main></div>",
    "less-than sign in an attribute": f"<div>{ARTICLE.replace('The river', '<a title=' + chr(34) + 'a < b > c' + chr(34) + ' href=x>The river</a>')}</div>",
    "forty rules between parts": f"<article><h1>Bridge closed</h1><p>{ONE}</p>{'<hr>' * 40}<p>{TWO}</p></article>",
    "empty boxes after the heading": f"<div class=content><h1>Bridge closed</h1>{'<div></div>' * 12}<p>{ONE}</p><p>{TWO}</p></div>",
    "names that only look like adverts": ARTICLE.join(["<section>", "</section>"]).replace("<p>", "<p class='share-price search-results'>"),
    "table layout": f"<table><tr><td class=nav><a href=a>News</a><a href=b>Sport</a></td><td>{ARTICLE}</td></tr></table>",
    "unclosed tags": f"<html><body><ul class=nav><li><a href=x>One<li><a href=y>Two</ul><div><h1>Bridge closed</h1><p>{ONE}<p>{TWO}</div>",
    "comments below": f"<div id=post>{ARTICLE}</div><div id=comments><p>{LONG}</p><p>{LONG}</p></div>",
    "cookie text first": f"<div class='cookie-consent'><p>{LONG}</p></div><main>{ARTICLE}</main><aside>{LONG}</aside>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_only_the_article_is_returned(layout):
    assert main_text(LAYOUTS[layout], {}) == TEXT
