"""Web pages as trees of blocks, and what can be said about each block.

Markup is read as browsers read it: unclosed paragraphs, list items and cells
end where the next begins, end tags without a start are passed over. Inline
markup makes no node; a run of text between two block boundaries is a leaf.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np

#: Elements that begin a new block.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 header footer nav aside ul ol li dl dt dd table caption "
    "thead tbody tfoot tr td th form fieldset blockquote pre figure figcaption address details summary center hr".split())
#: Elements whose text is no text of the page.
HIDDEN = frozenset("head template noscript svg math object select button canvas audio video".split())
#: Elements that hold no markup.
RAW = frozenset("script style title textarea iframe xmp".split())
#: A comment, a tag with its name and attributes, or a declaration. Each also ends with the page,
#: so every character is read once however broken the markup is.
_MARKUP = re.compile(r"""<(?:!--(?:.*?-->|.*)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+)>?|[!?/][^>]*>?)""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.IGNORECASE)
#: Open elements that a new one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "tbody"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

#: Words in tag names, classes, ids and roles, by what they tell about an element.
TOKENS = {
    "main": "article content main post entry story body text",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs",
    "top": "header head banner masthead topbar logo",
    "bottom": "footer foot copyright legal imprint",
    "side": "aside sidebar side widget related recommended recommendations more trending popular",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion outbrain taboola",
    "notice": "cookie cookies consent notice alert banner popup modal newsletter subscribe subscription gdpr paywall",
    "reader": "comment comments reply replies respond discussion disqus reviews",
    "form": "form search login signup contact poll",
    "share": "share sharing social tags tag meta byline",
}
_GROUPS: dict[str, int] = {}
for _group, _words in enumerate(TOKENS.values()):
    for _word in _words.split():
        _GROUPS[_word] = _GROUPS.get(_word, 0) | 1 << _group
_TOKEN = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
MAIN = 1

FEATURES = ["leaf", "depth", "heading", "paragraph", "item", "chars", "share", "links", "density", "prose", "noise",
            "position", "siblings", "alike", "beside", "above_main", "above_other", "headed", *TOKENS]


class PageNodes:
    """The block tree of a page in document order.

    ``parents`` has the position of each node's parent (the first node has -1),
    ``texts`` the text of leaves (None for elements), white space as one space.
    """

    def __init__(self, html: str):
        self.parents, self.texts, self.tags, self.groups, self.depths = [-1], [None], ["#page"], [0], [0]
        self.chars, self.linked = [0], [0]
        self._open, self._count = [0], {}
        self._run, self._hidden, self._hiding, self._link, self._link_chars = [], None, 0, False, 0
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        at = 0
        while markup := _MARKUP.search(html, at):
            if markup.start() > at:
                self._text(html[at:markup.start()])
            at = markup.end()
            end, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if end:
                self._end_tag(tag)
            elif tag in RAW:
                closing = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                at = closing.start() if closing else len(html)
                closing = _MARKUP.match(html, at)
                at = closing.end() if closing else at
            else:
                self._start_tag(tag, attributes)
        self._text(html[at:])

    def _end_block(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            self._node("#text", 0, text)
            self.chars[-1], self.linked[-1] = len(text), min(self._link_chars, len(text))
        self._run, self._link_chars = [], 0

    def _node(self, tag: str, group: int, text: str | None = None) -> None:
        parent = self._open[-1]
        self.parents.append(parent)
        self.texts.append(text)
        self.tags.append(tag)
        self.groups.append(group)
        self.depths.append(self.depths[parent] + 1)
        self.chars.append(0)
        self.linked.append(0)

    def _pop(self) -> str:
        tag = self.tags[self._open.pop()]
        self._count[tag] -= 1
        self._link = False
        return tag

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self._hidden == "head" and tag in BLOCKS:
            self._hidden = None
        if self._hidden:
            self._hiding += tag == self._hidden
        elif tag in HIDDEN:
            self._hidden, self._hiding = tag, 1
        elif tag in BLOCKS:
            self._end_block()
            while self.tags[self._open[-1]] == "p" or self.tags[self._open[-1]] in ENDS.get(tag, ()):
                self._pop()
            group = _GROUPS.get(tag, 0) if tag != "body" else 0  # every page has one
            for names in _NAMES.findall(attributes):
                for word in _TOKEN.findall(_CAMEL.sub(" ", "".join(names)).lower()):
                    group |= _GROUPS.get(word, 0)
            self._node(tag, group)
            if tag != "hr":
                self._open.append(len(self.parents) - 1)
                self._count[tag] = self._count.get(tag, 0) + 1
        elif tag == "a":
            self._link = True
        elif tag == "br":
            self._run.append(" ")

    def _end_tag(self, tag: str) -> None:
        if self._hidden:
            self._hiding -= tag == self._hidden
            if not self._hiding:
                self._hidden = None
        elif tag == "a":
            self._link = False
        elif self._count.get(tag):
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag in BLOCKS:
            self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._hidden:
            text = unescape(text)
            self._run.append(text)
            if self._link:
                self._link_chars += len(text)


def node_features(page: PageNodes) -> np.ndarray:
    """One row of :data:`FEATURES` per node of a page."""
    parents, n = page.parents, len(page.parents)
    chars, linked = list(page.chars), list(page.linked)
    prose, noise, elements, leaves = [0] * n, [0] * n, [1] * n, [0] * n
    children, inner, headed = [0] * n, [0] * n, [int(t in HEADINGS) for t in page.tags]
    for i in range(n - 1, 0, -1):
        parent, tag = parents[i], page.tags[i]
        if tag == "#text":
            prose[i] = chars[i] if chars[i] - linked[i] > 80 else 0
        if page.groups[i] & ~MAIN:
            noise[i] = chars[i]
        for total in (chars, linked, prose, noise, elements):
            total[parent] += total[i]
        headed[parent] = max(headed[parent], headed[i])
        children[parent] += 1
        inner[parent] += tag == "p" or tag == "#text"
    whole, before = max(chars[0], 1), 0
    above = [(0, 0)] * n
    at = np.empty(n)
    for i in range(n):
        at[i] = before / whole
        if page.texts[i] is not None:
            before += chars[i]
        if i:
            main, other = above[parents[i]]
            group = page.groups[parents[i]]
            above[i] = (main + (group & MAIN), other + ((group & ~MAIN) > 0))
    groups, parent = np.array(page.groups), np.maximum(parents, 0)
    size, link, prose, noise, elements, children, inner = (
        np.array(x, float) for x in (chars, linked, prose, noise, elements, children, inner))
    filled = np.maximum(size, 1)
    tags = page.tags
    columns = [
        [t == "#text" for t in tags], page.depths, [t in HEADINGS for t in tags], [t == "p" for t in tags],
        [t in ("li", "td", "th", "dt", "dd") for t in tags], np.log1p(size), size / whole, link / filled,
        np.log1p(size / elements), prose / filled, noise / filled, at, np.log1p(children[parent]),
        inner[parent] / np.maximum(children[parent], 1), np.log1p((size[parent] - size) / np.maximum(children[parent] - 1, 1)),
        *np.array(above).T, headed, *((groups >> g) & 1 for g in range(len(TOKENS)))]
    return np.column_stack([np.asarray(c, float) for c in columns])
