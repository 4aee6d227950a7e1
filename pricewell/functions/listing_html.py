"""Per-page helper that turns one captured search-result page into listing
rows.  It runs inside ``mapInPandas`` tasks; Spark distributes the pages.

The page is parsed once with the standard library's ``html.parser`` into a
light element tree, and a handful of CSS-style selectors (tag, class,
attribute tests and the descendant combinator) pick the fields.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
NO_TEXT = {"script", "style", "template"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order."""
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def strings(self):
        for c in self.children:
            if isinstance(c, Node):
                if c.tag not in NO_TEXT:
                    yield from c.strings()
            else:
                yield c

    def text(self, sep: str = "") -> str:
        return sep.join(self.strings())


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html or "")
    b.close()
    return b.root


# ---------------------------------------------------------------- selectors

_COMPOUND = re.compile(r"([a-zA-Z0-9]+)?((?:\.[\w-]+|\[[^\]]+\])*)")
_PART = re.compile(r"\.([\w-]+)|\[([\w-]+)(?:([*$^]?=)[\"']?([^\"'\]]*)[\"']?)?\]")


def _compile_compound(text: str):
    m = _COMPOUND.fullmatch(text)
    if not m:
        raise ValueError(f"unsupported selector: {text}")
    tag, rest = m.group(1), m.group(2)
    tests = []
    for cls, attr, op, val in _PART.findall(rest):
        tests.append(("class", cls) if cls else ("attr", attr, op, val))

    def match(n: Node) -> bool:
        if tag and n.tag != tag:
            return False
        for t in tests:
            if t[0] == "class":
                if t[1] not in n.classes():
                    return False
                continue
            _, attr, op, val = t
            if attr not in n.attrs:
                return False
            v = n.attrs[attr]
            if (op == "=" and v != val) or (op == "*=" and val not in v) or \
                    (op == "$=" and not v.endswith(val)) or (op == "^=" and not v.startswith(val)):
                return False
        return True
    return match


def _compile(selector: str):
    steps = [_compile_compound(s) for s in selector.split()]

    def match(n: Node, scope: Node) -> bool:
        if not steps[-1](n):
            return False
        anc, i = n.parent, len(steps) - 2
        while i >= 0 and anc is not None and anc is not scope.parent:
            if steps[i](anc):
                i -= 1
            anc = anc.parent
        return i < 0
    return match


_CACHE: dict[str, list] = {}


def select(scope: Node, selector: str) -> list[Node]:
    """Elements below ``scope`` matching any selector of a comma list, in
    document order."""
    ms = _CACHE.get(selector)
    if ms is None:
        ms = _CACHE[selector] = [_compile(s.strip()) for s in selector.split(",")]
    return [n for n in scope.iter() if any(m(n, scope) for m in ms)]


def select_one(scope: Node, selector: str) -> Node | None:
    found = select(scope, selector)
    return found[0] if found else None


def first_of(scope: Node, selectors: list[str]) -> Node | None:
    for s in selectors:
        n = select_one(scope, s)
        if n is not None:
            return n
    return None


# ------------------------------------------------------------------ cards

CARD = 'div[data-component-type="s-search-result"][data-asin]'
LINK = ['a[href*="/dp/"]', 'a[href*="/gp/"]', "h2 a", "a.a-link-normal"]
#: Where each text of a card is found, fall-back markups last.
TEXTS = {
    "title": ["h2 a span", "a.a-link-normal .a-size-medium", "a h2"],
    "price_text": ["span.a-price span.a-offscreen"],
    "rating_text": ["span.a-icon-alt"],
    "reviews_text": ["span.a-size-base.s-underline-text",
                     "span[aria-label$='ratings'], span[aria-label$='rating']"],
}


def _attribute(node: Node | None, name: str) -> str | None:
    return None if node is None else node.attrs.get(name)


def card_texts(html: str, site: str) -> list[dict]:
    """The raw texts of every card of a search page, null where it has none."""
    out = []
    for position, card in enumerate(select(parse(html), CARD), start=1):
        found = {name: first_of(card, selectors) for name, selectors in TEXTS.items()}
        out.append({"position": position, "asin": card.attrs["data-asin"],
                    "link": urljoin(site, _attribute(first_of(card, LINK), "href") or ""),
                    "image_url": _attribute(select_one(card, "img.s-image"), "src"),
                    "card_text": card.text(" ")}
                   | {name: None if node is None else node.text() for name, node in found.items()})
    return out


def next_page(html: str, site: str) -> str | None:
    """The enabled next-page link of a page, resolved against ``site``."""
    el = select_one(parse(html), "a.s-pagination-next")
    if el is None or "s-pagination-disabled" in el.classes():
        return None
    href = el.attrs.get("href")
    return urljoin(site, href) if href else None


# Parsers by provider name (trimmed, lower-cased).
PROVIDERS = {"bazaar": card_texts}
