"""Composed web pages with known main text, to train the extraction of main text.

Each page puts an article among menus, headers, notices, adverts, forms, sidebars, reader comments and
footers.  Elements, class names, nesting and lengths are drawn at random; words are random letters, so
nothing is learned about a language.
"""

from __future__ import annotations

import random

# Starts every run of main text in a composed page.
MARK = "\x01"

MAIN = ["article", "content", "main", "post body", "entry content", "story", "article text", "page content", "text"]
NAVIGATION = ["nav", "menu", "navbar", "breadcrumb", "pagination", "topbar menu", "links", "tabs", "toc"]
HEADER = ["header", "masthead", "banner", "logo", "top", "site title", "branding"]
FOOTER = ["footer", "copyright", "bottom", "legal", "site info", "colophon"]
SIDEBAR = ["sidebar", "aside", "widget", "related", "recommended", "popular", "trending", "more stories"]
NOTICE = ["notice", "cookie", "consent", "alert", "gdpr", "popup", "modal", "overlay", "message", "disclaimer", "paywall"]
ADVERT = ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "adsense", "sponsor", "promotion"]
FORM = ["form", "search", "newsletter", "subscribe", "login", "signup", "contact form"]
COMMENTS = ["comments", "comment list", "discussion", "replies", "responses", "disqus", "reviews", "respond"]
EXTRAS = ["share", "social", "tags", "meta tools", "author card", "byline"]
WRAPPERS = ["container", "wrapper", "row", "page", "col", "inner", "site", "layout"]


class Composer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int, signs: bool = True) -> str:
        """From ``low`` to ``high`` words, short runs likelier, with sentence signs on request."""
        r = self.rng
        n = round(low * (high / low) ** r.random())
        made = ["".join(r.choices("etaoinshrdlu", k=r.randint(2, 9))) for _ in range(n)]
        if signs:
            made = [w + r.choice(",.;.") if r.random() < 0.12 else w for w in made]
            made[-1] += r.choice("..?!") if r.random() < 0.8 else ""
        return " ".join(made).capitalize()

    def element(self, tags: list[str], names: list[str], inner: str, bare: float = 0.1) -> str:
        """``inner`` in one of ``tags``; a plain ``div`` or ``section`` nearly always has a name."""
        r = self.rng
        tag = r.choice(tags)
        named = r.random() < (1 - bare if tag in ("div", "section", "ul") else 0.4)
        return f"<{tag}{' ' + r.choice(['class', 'class', 'id']) + '=' + chr(34) + r.choice(names) + chr(34) if named else ''}>{inner}</{tag}>"

    def links(self, low: int, high: int, listed: float = 0.7) -> str:
        r = self.rng
        made = [f'<a href="/{i}">{self.words(1, 6, False)}</a>' for i in range(r.randint(low, high))]
        return f"<ul>{''.join(f'<li>{a}</li>' for a in made)}</ul>" if r.random() < listed else r.choice([" ", " | ", "<br>"]).join(made)

    def paragraphs(self, low: int, high: int, longest: int, mark: str = "") -> str:
        return "".join(f"<p>{mark}{self.words(1, longest)}</p>" for _ in range(self.rng.randint(low, high)))

    def main_block(self) -> str:
        r, kind = self.rng, self.rng.random()
        if kind < 0.72:
            text = self.words(1, 250)
            if r.random() < 0.25:
                text = f"<b>{text}" + r.choice(["</b>", "<br>"]) + self.words(1, 40)
            if r.random() < 0.15:
                text += f' <a href="/x">{self.words(1, 5, False)}</a> {self.words(1, 40)}'
            return f"<p>{MARK}{text}" + r.choice(["</p>", "</p>", "</p>", ""])
        if kind < 0.82:
            return r.choice(["<h2>{}</h2>", "<h3>{}</h3>"]).format(MARK + self.words(1, 10, False))
        if kind < 0.90:
            items = [self.words(1, 30) for _ in range(r.randint(2, 8))]
            return "<ul>" + "".join(f"<li>{MARK}{i}</li>" for i in items) + "</ul>"
        if kind < 0.94:
            return f"<blockquote>{MARK}{self.words(5, 60)}</blockquote>"
        if kind < 0.97:
            return f"<table>{''.join(f'<tr><td>{MARK}{self.words(1, 4)}</td><td>{MARK}{self.words(1, 4)}</td></tr>' for _ in range(r.randint(1, 5)))}</table>"
        return f"<figure><figcaption>{MARK}{self.words(2, 20)}</figcaption></figure>"

    def extra(self, kind: str) -> str:
        """One block that isn't main text."""
        r = self.rng
        if kind == "navigation":
            return self.element(["nav", "nav", "div", "ul"], NAVIGATION, self.links(2, 14), 0.3)
        if kind == "header":
            return self.element(["header", "header", "div"], HEADER, r.choice(["<h1>{}</h1>", "<p>{}</p>", "{}"]).format(self.words(1, 8, False)) + (self.links(2, 8) if r.random() < 0.5 else ""))
        if kind == "footer":
            return self.element(["footer", "footer", "div"], FOOTER, r.choice(["&copy; ", ""]) + self.words(2, 40) + (self.links(1, 8) if r.random() < 0.5 else ""))
        if kind == "sidebar":
            return self.element(["aside", "aside", "div", "section"], SIDEBAR, f"<h3>{self.words(1, 4, False)}</h3>" + r.choice([self.links(2, 10), self.paragraphs(1, 3, 60)]), 0.05)
        if kind == "notice":
            return self.element(["div", "div", "section", "dialog"], NOTICE, r.choice(["<p>{}</p>", "{}"]).format(self.words(3, 60)), 0)
        if kind == "advert":
            return self.element(["div", "div", "aside", "section"], ADVERT, r.choice(["<p>{}</p>", "{}", '<a href="/x">{}</a>']).format(self.words(2, 60)), 0)
        if kind == "form":
            return self.element(["form"], FORM, f"<label>{self.words(1, 6, False)}</label><input>" + r.choice(["", f"<p>{self.words(2, 30)}</p>"]))
        if kind == "comments":
            one = r.choice([["div"], ["article"], ["li"]])
            inner = "".join(self.element(one, ["comment", "comment reply", "review"], f"<p>{self.words(1, 3, False)}</p>" + self.paragraphs(1, 3, 120)) for _ in range(r.randint(1, 8)))
            return self.element(["section", "div", "ul"] if one == ["li"] else ["section", "div"], COMMENTS, f"<h3>{self.words(1, 3, False)}</h3>" + inner, 0)
        return self.element(["div", "ul", "section"], EXTRAS, self.links(1, 6) if r.random() < 0.6 else self.words(1, 12), 0)

    def page(self) -> str:
        r = self.rng
        blocks = [f"<h1>{MARK}{self.words(1, 16, False)}</h1>"] if r.random() < 0.85 else []
        blocks += [self.main_block() for _ in range(round(1 * 30 ** r.random()))]
        for kind in ("advert", "other", "sidebar", "notice", "form"):
            if r.random() < 0.15:
                blocks.insert(r.randint(1, len(blocks)), self.extra(kind))
        if r.random() < 0.15:
            blocks.append(self.extra("comments"))
        main = self.element(["article", "article", "main", "div", "div", "section"], MAIN, "".join(blocks), 0.15)
        before = [k for k, p in (("header", 0.5), ("navigation", 0.8), ("notice", 0.3), ("advert", 0.35), ("form", 0.2), ("sidebar", 0.2)) if r.random() < p]
        after = [k for k, p in (("other", 0.3), ("comments", 0.35), ("sidebar", 0.35), ("advert", 0.3), ("navigation", 0.2), ("notice", 0.1), ("form", 0.2)) if r.random() < p]
        r.shuffle(before)
        r.shuffle(after)
        body = "".join([*map(self.extra, before), main, *map(self.extra, after)])
        for _ in range(r.randint(0, 2)):
            body = self.element(["div"], WRAPPERS, body, 0.3)
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}{self.extra('footer') if r.random() < 0.8 else ''}</body></html>"
