"""Made-up web pages whose main text is known, to fit the extraction model on.

Layouts vary in markup, naming and order: sites use ``<article>``, or a division
with a telling class, or one without; menus, adverts, notices, forms, sidebars
and reader comments stand around and inside the text. Words mean nothing.
"""

from __future__ import annotations

import random

#: Stands in all main text, so that its blocks are known after parsing.
MARK = "\ue000"

_SYLLABLES = "an be co der en for ge hi in ka lo mer no or pa qui ra sen to ul ver wi".split()


class _Site:
    """One page layout; every choice comes from the generator."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.named = self.rng.random() < 0.8  # classes say what a division is for
        self.semantic = self.rng.random() < 0.6  # tags do

    def some(self, chance: float) -> bool:
        return self.rng.random() < chance

    def words(self, low: int, high: int) -> str:
        count = int(low * (high / low) ** self.rng.random())
        return " ".join("".join(self.rng.choices(_SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(count))

    def box(self, tag: str, names: str, inner: str) -> str:
        """An element that its tag or its class gives away, or neither."""
        if not self.semantic or tag == "div":
            tag = self.rng.choice(("div", "div", "section"))
        name = self.rng.choice(names.split())
        attribute = self.rng.choice(("class", "class", "id"))
        if not self.named:
            name = self.rng.choice(("box", "row", "c1", ""))
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/x">{self.words(1, 5)}</a>' for _ in range(self.rng.randint(low, high))]
        if self.some(0.7):
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return self.rng.choice((" | ", " ", "<br>")).join(items)

    def advert(self) -> str:
        return self.box("div", "ad ads advert sponsored promo ad-slot advertisement", self.wrapped(self.words(4, 40)))

    def wrapped(self, text: str) -> str:
        return f"<p>{text}</p>" if self.some(0.5) else text

    def notice(self) -> str:
        return self.box("div", "cookie-consent notice alert newsletter popup", self.wrapped(self.words(6, 50)))

    def form(self) -> str:
        return f'<form>{self.words(1, 8)} <input name="q"> <button>{self.words(1, 2)}</button></form>'

    def comments(self) -> str:
        one = [self.box("div", "comment reply comment-body", f"<b>{self.words(1, 2)}</b> {self.wrapped(self.words(3, 80))}")
               for _ in range(self.rng.randint(1, 8))]
        return self.box("section", "comments discussion respond", f"<h3>{self.words(1, 3)}</h3>" + "".join(one))

    def side(self) -> str:
        return self.box("aside", "sidebar related widget side more", f"<h3>{self.words(1, 4)}</h3>" + (
            self.links(2, 10) if self.some(0.7) else self.wrapped(self.words(5, 60))))

    def share(self) -> str:
        return self.box("div", "share social tags", self.links(2, 5))

    def block(self) -> str:
        """A block of main text."""
        kind, text = self.rng.random(), MARK + self.words(2, 200)
        if self.some(0.2):
            text += f' <a href="/y">{self.words(1, 5)}</a> {self.words(1, 20)}'
        if kind < 0.7:
            return f"<p>{text}</p>" if self.some(0.8) else f"<p><b>{text}<br>"
        if kind < 0.8:
            return f"<h2>{MARK}{self.words(1, 10)}</h2>"
        if kind < 0.87:
            return "<ul>" + "".join(f"<li>{MARK}{self.words(2, 25)}</li>" for _ in range(self.rng.randint(2, 6))) + "</ul>"
        if kind < 0.92:
            return f"<blockquote><p>{text}</p></blockquote>"
        if kind < 0.95:
            row = "".join(f"<td>{MARK}{self.words(1, 4)}</td>" for _ in range(3))
            return "<table>" + f"<tr>{row}</tr>" * self.rng.randint(1, 4) + "</table>"
        return f"<div>{text}</div>"

    def article(self) -> str:
        title = f"<h1>{MARK}{self.words(1, 14) if self.some(0.9) else self.rng.choice(_SYLLABLES)}</h1>" if self.some(0.85) else ""
        if title and self.some(0.35):
            title = f"<header>{title}</header>"
        parts = [self.block() for _ in range(self.rng.choice((1, 1, 2, 3, 5, 8, 13, 21)))]
        for extra in (self.advert, self.side, self.share, self.notice):
            if self.some(0.12):
                parts.insert(self.rng.randint(0, len(parts)), extra())
        if self.some(0.08):
            parts.append(self.comments())
        inner = title + "".join(parts)
        if self.some(0.2):
            inner = f"<div>{inner}</div>"
        return self.box(self.rng.choice(("article", "article", "main")), "content article post entry story main-content", inner)

    def page(self) -> str:
        top = []
        if self.some(0.5):
            top.append(self.box("header", "header masthead top", f"{self.words(1, 4)} " + (self.form() if self.some(0.3) else "")))
        if self.some(0.85):
            top.append(self.box("nav", "nav menu navbar breadcrumb", self.links(2, 12)))
        for extra, chance in ((self.advert, 0.5), (self.notice, 0.2), (self.side, 0.2), (self.form, 0.1)):
            if self.some(chance):
                top.insert(self.rng.randint(0, len(top)), extra())
        low = [x() for x, chance in ((self.comments, 0.25), (self.side, 0.3), (self.advert, 0.25), (self.notice, 0.1),
                                     (self.share, 0.15), (self.form, 0.1)) if self.some(chance)]
        self.rng.shuffle(low)
        if self.some(0.85):
            low.append(self.box("footer", "footer copyright foot", f"&copy; {self.wrapped(self.words(2, 30))}"))
        middle = self.article() if self.some(0.97) else ""
        if self.some(0.2):
            middle = f'<div class="{self.rng.choice(("wrap", "container", "page"))}">{middle}{"".join(low[:1])}</div>'
            low = low[1:]
        return (f"<html><head><title>{self.words(1, 8)}</title></head><body>{''.join(top)}{middle}{''.join(low)}"
                + ("</body></html>" if self.some(0.9) else ""))


def layout(seed: int) -> str:
    """The page of a seed; :data:`MARK` stands in every block of its main text."""
    return _Site(seed).page()
