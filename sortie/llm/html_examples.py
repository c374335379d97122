"""Labelled example pages for the block model of ``html_text``.

The pages are made up: regions in usual markup, filled with nonsense words, each marked as part of
the article or not. The lists hold the elements and class names that sites give such regions.
"""

from __future__ import annotations

import random

ARTICLE = ["article", "main", "div content", "div post-body", "section entry-content", "div article-text", "div story", "main content", "article post", "div id=main"]
OTHER = {
    "menu": ["nav", "div menu", "ul navigation", "div navbar", "div breadcrumbs", "nav main-menu", "div topnav", "div tabs"],
    "header": ["header", "div header", "div masthead", "header site-header", "div banner", "div id=header", "div top-bar", "div logo"],
    "footer": ["footer", "div footer", "div copyright", "footer site-footer", "div bottom", "div id=footer", "div legal"],
    "sidebar": ["aside", "div sidebar", "aside related", "div widget", "div recommended", "aside rail", "div more-stories", "div popular", "div tags", "div author-bio"],
    "notice": ["div cookie", "div notice", "div consent", "div popup", "div alert", "div cookie-banner", "div gdpr", "div disclaimer", "div modal", "div message"],
    "advert": ["div ad", "div ads", "div advert", "div sponsored", "ins adsbygoogle", "div promo", "div advertisement", "aside promoted", "div banner-ad"],
    "form": ["form", "form newsletter", "div subscribe", "form search", "div signup", "form login", "fieldset", "div contact-form"],
    "comments": ["section comments", "div comments", "div comment-list", "ol commentlist", "div id=comments", "section responses", "div discussion", "div replies", "div disqus"],
}
INSIDE = {"comments": ["article comment", "div comment", "li comment", "div reply"], "sidebar": ["article teaser", "div item"]}


def _words(chance: random.Random, n: int) -> str:
    word = lambda: "".join(chance.choice("bdfgklmnprstv") + chance.choice("aeiou") for _ in range(chance.randint(1, 4)))
    return " ".join(word() for _ in range(n)).capitalize() + chance.choice([".", ".", ".", "", "!", "?"])


def _element(what: str, inner: str) -> str:
    tag, _, name = what.partition(" ")
    mark = f' id="{name[3:]}"' if name.startswith("id=") else f' class="{name}"' if name else ""
    return f"<{tag}{mark}>{inner}</{tag}>"


def example_pages(n: int = 400, seed: int = 7) -> list[tuple[str, list[bool]]]:
    """Pages and, for each of their text blocks in order, whether it belongs to the article."""
    chance = random.Random(seed)
    pages = []
    for _ in range(n):
        labels: list[bool] = []

        def block(article: bool, tag: str, words: int, link: bool = False) -> str:
            labels.append(article)
            text = _words(chance, words)
            return f"<{tag}><a href='#'>{text}</a></{tag}>" if link else f"<{tag}>{text}</{tag}>"

        def other(kind: str) -> str:
            inner = ""
            for _ in range(chance.randint(1, 4)):
                item = block(False, chance.choice(["li", "p", "div", "p", "h3", "span"]) if kind not in ("menu",) else "li", chance.randint(1, 30 if kind != "menu" else 3), kind == "menu" or chance.random() < 0.2)
                item = item.replace("<span>", "<div>").replace("</span>", "</div>")
                inner += _element(chance.choice(INSIDE[kind]), item) if kind in INSIDE and chance.random() < 0.7 else item
            return _element(chance.choice(OTHER[kind]), inner)

        page = "<html><head>" + block(False, "title", 5) + "</head><body>"
        for kind in ("notice", "header", "menu", "advert"):
            page += other(kind) if chance.random() < 0.6 else ""
        inner = block(True, chance.choice(["h1", "h2"]), chance.randint(1, 8)) if chance.random() < 0.9 else ""
        for _ in range(chance.randint(1, 8)):
            inner += block(True, chance.choice(["p", "p", "p", "p", "li", "blockquote", "h2", "td", "pre", "div"]), chance.choice([1, 2, 5, 20, 40, 80]), chance.random() < 0.05)
            inner += other(chance.choice(["advert", "form", "sidebar", "notice"])) if chance.random() < 0.12 else ""
        inner += other("comments") if chance.random() < 0.3 else ""
        article = _element(chance.choice(ARTICLE), inner)
        page += _element(chance.choice(["div wrapper", "div container", "main", "div id=page"]), article) if chance.random() < 0.4 else article
        for kind in ("comments", "sidebar", "form", "advert", "footer"):
            page += other(kind) if chance.random() < 0.5 else ""
        pages.append((page + "</body></html>", labels))
    return pages
