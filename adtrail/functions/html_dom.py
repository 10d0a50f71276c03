"""A small HTML tree and CSS-selector helper for the page extraction jobs.

No HTML package is available to the workers, so pages are read with the
standard library's ``html.parser`` into a light element tree.  Selectors
support what listing pages need: ``tag``, ``.class`` (whole tokens), ``#id``,
descendant (space) and child (``>``) steps.  Entities are decoded; text of an
element is all its text nodes concatenated.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def text_nodes(self) -> list[str]:
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return out

    def text(self) -> str:
        return "".join(self.text_nodes())

    def stripped_nodes(self) -> list[str]:
        """Non-blank text nodes, trimmed."""
        return [t.strip() for t in self.text_nodes() if t.strip()]

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))


# Start tags that end an open element first (HTML's optional end tags):
# new tag -> (tags it closes, tags that stop the search).
IMPLIED_END = {
    "p": ({"p"}, {"div", "section", "td", "th", "li", "dd", "body"}),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
BLOCK_TAGS = {
    "div", "section", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "form", "header",
    "footer", "article", "aside", "nav", "pre", "blockquote", "hr",
}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.stack = [self.root]
        self.after_comment = False

    def _close_implied(self, tag):
        closes, stops = IMPLIED_END.get(tag, (set(), set()))
        if tag in BLOCK_TAGS:
            closes, stops = {"p"}, {"div", "section", "td", "th", "li", "dd", "body"}
        cut = len(self.stack)
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i].tag
            if name in stops:
                break
            if name in closes:
                cut = i  # go on: a new row also ends the row around an open cell
        del self.stack[cut:]

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str) and not self.after_comment:
            siblings[-1] += data  # the parser hands over text in parts when it holds a "<"
        else:
            siblings.append(data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


_STEP = re.compile(r"^([a-zA-Z0-9_-]*)((?:[.#][A-Za-z0-9_-]+)*)$")


@lru_cache(maxsize=256)
def _compile(selector: str) -> list[tuple[str, tuple[str | None, list[str], str | None]]]:
    """'div.a > span.b c' -> [(' ', step), ('>', step), (' ', step)]."""
    tokens = selector.replace(">", " > ").split()
    steps = []
    relation = " "
    for tok in tokens:
        if tok == ">":
            relation = ">"
            continue
        m = _STEP.match(tok)
        if not m:
            raise ValueError(f"unsupported selector step: {tok}")
        tag = m.group(1) or None
        classes = re.findall(r"\.([A-Za-z0-9_-]+)", m.group(2))
        ids = re.findall(r"#([A-Za-z0-9_-]+)", m.group(2))
        steps.append((relation, (tag, classes, ids[0] if ids else None)))
        relation = " "
    return steps


def _matches(el: Element, step) -> bool:
    tag, classes, el_id = step
    if tag and el.tag != tag:
        return False
    if classes:
        have = el.classes
        if any(c not in have for c in classes):
            return False
    if el_id is not None and el.get("id") != el_id:
        return False
    return True


def select(scope: Element | None, selector: str) -> list[Element]:
    """All elements under ``scope`` matching ``selector``, in document order."""
    if scope is None:
        return []
    current = [scope]
    for relation, step in _compile(selector):
        found: list[Element] = []
        seen: set[int] = set()
        for base in current:
            pool = (c for c in base.children if isinstance(c, Element)) if relation == ">" else base.descendants()
            for el in pool:
                if id(el) not in seen and _matches(el, step):
                    seen.add(id(el))
                    found.append(el)
        current = _document_order(scope, found) if len(current) > 1 else found
    return current


def _document_order(scope: Element, found: list[Element]) -> list[Element]:
    wanted = {id(e) for e in found}
    return [e for e in scope.descendants() if id(e) in wanted]


def first(scope: Element | None, selector: str) -> Element | None:
    steps = _compile(selector)
    if scope is not None and len(steps) == 1 and steps[0][0] == " ":
        return next((el for el in scope.descendants() if _matches(el, steps[0][1])), None)
    hits = select(scope, selector)
    return hits[0] if hits else None
