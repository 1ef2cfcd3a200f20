"""Labelled pages to learn main text from: varied layouts with made-up words.

An element marked ``data-main`` holds main text, down to any element marked ``data-other``. The marks
are read as labels only, never as features.
"""

from __future__ import annotations

import random

#: Names that sites give to the parts of a page, as classes or ids.
MAIN_NAMES = ("content", "article", "post", "entry", "story", "main", "body", "text", "article-body", "post-content", "entry-content", "main-content")
ASIDE_NAMES = {
    "menu": ("nav", "menu", "navbar", "breadcrumb", "topnav", "navigation", "tabs"),
    "head": ("header", "masthead", "top", "banner", "logo", "site-header"),
    "foot": ("footer", "bottom", "copyright", "site-footer", "legal", "colophon"),
    "side": ("sidebar", "side", "widget", "related", "recommended", "trending", "more", "popular", "archive", "tags"),
    "ad": ("ad", "ads", "advert", "sponsored", "promo", "promotion", "advertisement", "banner-ad"),
    "notice": ("cookie", "notice", "consent", "gdpr", "popup", "modal", "alert", "newsletter", "subscribe", "share", "social", "paywall"),
    "form": ("form", "search", "login", "signup", "contact-form"),
    "comment": ("comments", "comment", "replies", "discussion", "responses", "disqus", "comment-list"),
}


class PageMaker:
    """Pages drawn at random; equal seeds give equal pages."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int, end: str = "") -> str:
        r = self.rng
        word = lambda: "".join(r.choice("bcdfglmnprstvé") + r.choice("aeiouäó") for _ in range(r.randint(1, 4)))
        text = " ".join(word() + ("," if r.random() < 0.08 else "") for _ in range(r.randint(low, high)))
        return text[:1].upper() + text[1:].rstrip(",") + end

    def prose(self) -> str:
        """Sentences, now and then very few words, or with a link or emphasis inside."""
        r = self.rng
        if r.random() < 0.12:
            return self.words(1, 3, r.choice(("", ".", ".")))
        text = " ".join(self.words(3, 18, r.choice("....?!")) for _ in range(r.choice((1, 1, 2, 4, 7))))
        if r.random() < 0.2:
            text += f' <a href="/x">{self.words(1, 4)}</a>.'
        return f"<b>{text}<br>" if r.random() < 0.1 else text

    def named(self, names, tags=("div", "section")) -> tuple[str, str]:
        r = self.rng
        tag = r.choice(tags)
        return f'{tag} {r.choice(("class", "id", "class"))}="{r.choice(names)}"', tag

    def links(self) -> str:
        r = self.rng
        rows = [f'<li><a href="/{i}">{self.words(1, r.choice((1, 3, 8)))}</a></li>' for i in range(r.randint(2, 8))]
        return "<ul>" + "".join(rows) + "</ul>"

    def aside(self, kind: str) -> str:
        """A part of the page beside the main text."""
        r = self.rng
        plain = {"menu": ("nav",), "head": ("header",), "foot": ("footer",), "side": ("aside",), "form": ("form",)}.get(kind)
        opened, tag = (plain[0], plain[0]) if plain and r.random() < 0.5 else self.named(ASIDE_NAMES[kind])
        inner = {
            "menu": self.links, "head": lambda: f"<p>{self.words(1, 6)}</p>" + r.choice(("", self.links())),
            "foot": lambda: f"&copy; {self.words(1, 4)} &middot; {self.words(2, 20, '.')}" + r.choice(("", self.links())),
            "side": lambda: f"<h3>{self.words(1, 4)}</h3>" + r.choice((self.links(), f"<p>{self.prose()}</p>")),
            "ad": lambda: r.choice(("", "<p>")) + self.words(3, 30, "."), "notice": lambda: f"<p>{self.words(4, 30, '.')}</p><button>{self.words(1, 2)}</button>",
            "form": lambda: f"<label>{self.words(1, 3)}</label><input name=q><button>{self.words(1, 2)}</button>",
            "comment": lambda: f"<h3>{self.words(1, 2)}</h3>" + "".join(f'<div class="{r.choice(("comment", "reply"))}"><p>{self.prose()}</p></div>' for _ in range(r.randint(1, 5))),
        }[kind]()
        return f"<{opened}>{inner}</{tag}>"

    def main(self) -> str:
        """Headings, paragraphs, lists, quotes and tables, sometimes with an advert between them."""
        r = self.rng
        parts = [f"<h1>{self.words(2, 12)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice((0, 1, 2, 4, 8, 14))):
            parts.append(r.choice((
                *[f"<p>{self.prose()}</p>"] * 8, f"<p>{self.prose()}", f"<h2>{self.words(1, 8)}</h2>", f"<blockquote>{self.prose()}</blockquote>",
                f"<ul><li>{self.prose()}</li><li>{self.words(1, 9)}</li></ul>", f"<table><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr></table>",
                f"<pre>{self.words(2, 9)}</pre>", f"<figure><figcaption>{self.words(3, 12, '.')}</figcaption></figure>",
            )))
            if r.random() < 0.12:
                parts.append(self.aside(r.choice(("ad", "side", "notice"))).replace(">", " data-other>", 1))
        opened, tag = r.choice((("article", "article"), ("article", "article"), ("main", "main"), self.named(MAIN_NAMES, ("div", "section", "article")), self.named(MAIN_NAMES)))
        inside = "".join(parts)
        if r.random() < 0.15:
            inside += self.aside("comment").replace(">", " data-other>", 1)
        return f"<{opened} data-main>{inside}</{tag}>"

    def page(self) -> str:
        r = self.rng
        some = lambda *kinds: "".join(self.aside(k) for k in kinds if r.random() < 0.5)
        body = some("notice", "head", "menu", "ad", "form", "side") + self.main() + some("notice", "ad", "comment", "side", "form", "foot", "foot")
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>" + (f'<div id="{r.choice(("page", "wrapper", "container"))}">{body}</div>' if r.random() < 0.3 else body)


def labelled_pages(n: int = 400, seed: int = 11) -> list[str]:
    """``n`` pages with their main text marked."""
    maker = PageMaker(seed)
    return [maker.page() for _ in range(n)]
