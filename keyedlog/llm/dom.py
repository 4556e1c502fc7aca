"""Block structure of HTML pages: nested block elements and the runs of text between them.

Inline markup disappears from the text, character references are decoded, and scripts, styles, form
controls and other elements that hold no readable text are skipped.  Missing end tags are supplied
where HTML allows them to be left out, and end tags without a start tag are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary
table tbody td tfoot th thead tr ul""".split())
# Elements that end where one of these begins, unless an element of the second set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<skipped>script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video)
      (?=[\s/>])[^>]*>.*?(?:</(?P=skipped)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'"<>])*+)>
  | <[!?/][^>]*>
""", re.X | re.S | re.I)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Nodes in page order: block elements, and runs of text (tag ``#text``) as their leaves.

    ``end[i]`` is the node after the last one within node ``i``.
    """

    tag: list[str] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, tag: str, parent: int, names: tuple[str, ...] = (), text: str = "", linked: int = 0) -> int:
        i = len(self.tag)
        self.tag.append(tag)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if i else 0)
        self.end.append(i + 1)
        self.names.append(names)
        self.text.append(text)
        self.linked.append(linked)
        return i


def words_of(attributes: str) -> tuple[str, ...]:
    """Lower-case words of an element's class, id and role: ``postBody-2`` has post and body."""
    return tuple(w.lower() for value in ATTRIBUTE.findall(attributes) for w in WORD.findall(value))


def parse(html: str) -> Page:
    """The block structure of a page.  Node 0 stands for the whole page."""
    page = Page()
    stack, opened = [page.add("#page", 0)], Counter()
    pieces: list[str] = []
    linked, link = 0, 0  # characters of the run within links, and the depth of the block that holds the open link

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.add("#text", stack[-1], text=text, linked=min(linked, len(text)))
        pieces.clear()
        linked = 0

    def close(level: int) -> None:
        """End the open blocks from ``level`` on."""
        nonlocal link
        for i in stack[level:]:
            page.end[i] = len(page.tag)
            opened[page.tag[i]] -= 1
        del stack[level:]
        link = link if link <= level else 0

    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            piece = unescape(html[at:m.start()])
            pieces.append(piece)
            linked += len(piece) if link else 0
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            link = 0 if m["end"] else len(stack)
        elif tag in BLOCKS:
            flush()
            if m["end"]:
                if opened[tag]:
                    close(max(n for n in range(1, len(stack)) if page.tag[stack[n]] == tag))
                continue
            if page.tag[stack[-1]] == "p":
                close(len(stack) - 1)
            over, within = ENDS.get(tag, ((), ()))
            if any(opened[t] for t in over):
                for level in range(len(stack) - 1, 0, -1):
                    if page.tag[stack[level]] in within:
                        break
                    if page.tag[stack[level]] in over:
                        close(level)
                        break
            if tag != "hr":
                opened[tag] += 1
                stack.append(page.add(tag, stack[-1], words_of(m["attributes"])))
    pieces.append(unescape(html[at:]))
    linked += len(pieces[-1]) if link else 0
    flush()
    close(0)
    return page
