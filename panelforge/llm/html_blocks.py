"""Split HTML pages into text blocks, and build example pages with known main text."""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br img "
    # Formulas and drawings stand inside a line of text.
    "object svg g text tspan math mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom msub "
    "msup msubsup munder mover munderover mmultiscripts mtable mtr mtd semantics".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset("head title script style noscript template iframe annotation select option textarea button".split())
_IN_HEAD = frozenset("head title base link meta script style noscript template".split())  # others end an open head
_SPACED = frozenset(["br", "text", "mtd"])
_PATH = 64  # a block is described by so many of the elements around it
_ONE_LINE = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())  # closed by the next of their kind


class _Splitter(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self._open: list[tuple[str, str]] = []  # tag, and tag with the words of its class and id
        self._text: list[str] = []
        self._silent = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((tuple(name for tag, name in self._open[-_PATH:] if tag not in _INLINE), text))

    def _pop_to(self, at: int) -> None:
        self._silent -= sum(tag in _SILENT for tag, _ in self._open[at:])
        del self._open[at:]

    def _end_head(self) -> None:
        """Close a head whose end tag was left out, as anything else than its parts does."""
        if self._open and self._open[-1][0] == "head":
            self._pop_to(len(self._open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _SPACED:
            self._text.append(" ")
        if tag not in _INLINE:
            self.finish_block()
            if tag == "body":
                self._pop_to(0)
            elif tag in _ONE_LINE:
                for at in range(len(self._open) - 1, -1, -1):
                    if self._open[at][0] == tag or (tag[0] == "h" and self._open[at][0] == "p"):
                        self._pop_to(at)
                        break
                    if self._open[at][0] not in _INLINE and self._open[at][0] not in _ONE_LINE:
                        break
        if tag not in _EMPTY:
            named = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
            self._open.append((tag, " ".join([tag, *re.findall("[a-z]+", named.lower())])))
            self._silent += tag in _SILENT

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.finish_block()
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._pop_to(at)
                break

    def handle_data(self, data):
        if not data.isspace():
            self._end_head()
        if not self._silent:
            self._text.append(data)


def text_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The visible text blocks of a page in order, each with the elements around it.

    Inline elements do not divide a block. References are decoded, and white space
    becomes single spaces. Scripts, styles and form fields have no text. Tags that HTML
    lets authors leave out, such as the end of the head, may be missing.
    """
    splitter = _Splitter()
    splitter.feed(html or "")
    splitter.close()
    splitter.finish_block()
    return splitter.blocks


# Containers and words that mark the parts of a page, used to build examples.
_MAIN = [
    "article", "main", "article class='post'", "div class='content'", "div class='article-body'", "div id='main'",
    "div class='entry-content'", "section class='story'", "div class='post-text'", "main class='page-content'",
]
_ASIDE = {
    "menu": ["nav", "nav class='main-menu'", "div class='menu'", "ul class='navigation'", "div class='breadcrumbs'", "div id='nav'"],
    "header": ["header", "div class='header'", "header class='site-header'", "div id='top-bar'", "div class='masthead'"],
    "footer": ["footer", "div class='footer'", "footer class='site-footer'", "div id='bottom'", "div class='copyright'"],
    "sidebar": ["aside", "div class='sidebar'", "aside class='related'", "div class='widget'", "div id='side'", "div class='recommended'"],
    "notice": ["div class='cookie-notice'", "div id='consent'", "div class='banner'", "div class='popup'", "div class='notice'", "div role='alert'"],
    "advert": ["div class='ad'", "div class='ads'", "div class='advert'", "div class='sponsored'", "div id='promo'", "section class='advertisement'"],
    "form": ["form", "div class='newsletter'", "form class='search'", "div class='login'", "form id='subscribe'"],
    "comments": ["section class='comments'", "div class='comments'", "div id='comments'", "ol class='comment-list'", "div class='reader-comments'", "div class='replies'"],
}
_TELLING = (
    "home about contact login subscribe cookies accept privacy terms copyright rights reserved share menu search "
    "newsletter advertisement sponsored reply comment comments posted related read more follow sign email"
).split()


def example_page(rng: random.Random) -> tuple[str, set[str]]:
    """A made-up page and the texts of its main blocks."""
    main: set[str] = set()

    def words(count: int, telling: float = 0.0) -> str:
        made = ("".join(rng.choices("etaoinsrhldcu", k=rng.randint(2, 9))) for _ in range(count))
        return " ".join(rng.choice(_TELLING) if rng.random() < telling else word for word in made).capitalize()

    def sentences(most: int, telling: float = 0.0) -> str:
        return " ".join(words(rng.randint(1, 18), telling) + "." for _ in range(rng.randint(1, most)))

    def boxed(box: str, inside: str) -> str:
        return f"<{box}>{inside}</{box.split()[0]}>"

    def aside(kind: str) -> str:
        telling = rng.choice([0.0, 0.0, 0.3])
        if kind in ("menu", "footer", "sidebar") and rng.random() < 0.6:
            inside = "".join(f"<li><a href='/'>{words(rng.randint(1, 3), telling)}</a></li>" for _ in range(rng.randint(2, 7)))
            inside = f"<ul>{inside}</ul>"
        else:
            tag = rng.choice(["p", "p", "div", "span", "li", "h3"])
            inside = "".join(f"<{tag}>{sentences(4, telling)}</{tag}>" for _ in range(rng.randint(1, 4)))
            inside = inside if rng.random() < 0.6 else sentences(3, telling)
        return boxed(rng.choice(_ASIDE[kind]), inside)

    def body_block() -> str:
        text = sentences(rng.choice([1, 3, 8]))
        main.add(text)
        return boxed(rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "div", "pre", "td"]), text)

    blocks = [body_block() for _ in range(rng.randint(1, 12))]
    if rng.random() < 0.8:
        title = words(rng.randint(1, 10))
        main.add(title)
        blocks.insert(0, rng.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>"]).format(title))
    for kind in ("advert", "comments", "notice", "form", "sidebar"):
        if rng.random() < 0.12:
            blocks.insert(len(blocks) if kind == "comments" else rng.randint(1, len(blocks)), aside(kind))
    body = "".join(blocks)
    if rng.random() < 0.93:
        body = boxed(rng.choice(_MAIN[:2] + _MAIN), body)
    before = [aside(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [aside(k) for k in ("comments", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.45]
    page = "".join([*before, body, *after])
    if rng.random() < 0.3:
        page = boxed(rng.choice(["div class='wrapper'", "div id='page'", "div"]), page)
    return f"<html><body>{page}</body></html>", main
