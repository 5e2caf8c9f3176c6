"""Split raw HTML into blocks of text with the tags around them."""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterable
from dataclasses import dataclass

#: Elements that stay within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head noscript script style svg template textarea title".split())
#: An opening tag of the first kind ends an open one of the second, if nothing of the third lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_BARRIER = frozenset("article aside blockquote body button div fieldset figure footer form header li main nav object section table td th".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


class Element:
    """An open element: its tag with words of class and id, and a link to the element around it.

    ``added`` holds those of its names that no element around it has, so what is
    known of a place grows from the outside in, without a copy of the whole path.
    """

    __slots__ = ("names", "outer", "added", "depth", "marks")

    def __init__(self, names: tuple[str, ...], outer: Element | None, added: tuple[str, ...]) -> None:
        self.names, self.outer, self.added = names, outer, added
        self.depth: int = outer.depth + 1 if outer else 0
        #: Sum of what ``added`` stands for from the outside in, kept by the labeller.
        self.marks = None


#: The place of text outside all elements.
PAGE = Element((), None, ())


@functools.lru_cache(1 << 12)
def place(path: tuple[tuple[str, ...], ...]) -> Element:
    """The innermost of the elements named from the outside in."""
    if not path:
        return PAGE
    known = {name for element in path[:-1] for name in element}
    return Element(path[-1], place(path[:-1]), tuple(sorted(set(path[-1]) - known)))


@dataclass
class Block:
    """Text without markup, the innermost element around it, and its share in links."""

    text: str
    inside: Element
    linked: float = 0.0

    @property
    def path(self) -> tuple[tuple[str, ...], ...]:
        """Names of all elements around the text, from the outside in."""
        found, at = [], self.inside
        while at.outer:
            found.append(at.names)
            at = at.outer
        return tuple(reversed(found))


class _Open:
    """The open elements of a page, and where those of each tag stand."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, Element]] = []
        self.places: dict[str, list[int]] = {}
        self.names: set[str] = set()

    @property
    def inner(self) -> Element:
        return self.stack[-1][1] if self.stack else PAGE

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, or -1."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def push(self, tag: str, names: tuple[str, ...]) -> None:
        added = tuple(set(names) - self.names)
        self.names.update(added)
        self.places.setdefault(tag, []).append(len(self.stack))
        self.stack.append((tag, Element(names, self.inner, added)))

    def end(self, at: int) -> None:
        """Close the element at a place and all within it; -1 closes none."""
        while 0 <= at < len(self.stack):
            tag, element = self.stack.pop()
            self.places[tag].pop()
            self.names.difference_update(element.added)


def blocks_of(page: str | None) -> list[Block]:
    """Blocks of a page in order; markup that is broken or cut off ends where the next tag or the page does.

    Time and memory are in step with the page's length, however many elements are left open.
    """
    page = page or ""
    found: list[Block] = []
    opened = _Open()
    parts: list[str] = []
    inside = PAGE
    linked = at = 0

    def close() -> None:
        nonlocal linked
        # references are decoded with all parts at hand, and their blanks are blanks too
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, inside, min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal inside, linked
        if not parts or inside is PAGE:
            inside = opened.inner
        parts.append(text)
        if opened.places.get("a"):
            linked += len(text.strip())

    while at < len(page):
        mark = _MARKUP.search(page, at)
        if not mark:
            add(page[at:])
            break
        if mark.start() > at:
            add(page[at : mark.start()])
        at = mark.end()
        tag = (mark[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag not in HIDDEN:
            close()
        elif tag == "br":
            parts.append(" ")
        if mark[1]:
            opened.end(opened.last((tag,)))
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>|\Z", re.I).search(page, at)
            at = end.end()
        elif tag not in EMPTY:
            if tag not in INLINE:
                ended, barrier = _ENDS.get(tag, ({"p"}, _BARRIER))
                last = opened.last(ended)
                if last >= opened.last(barrier):
                    opened.end(last)
            names = " ".join(x for m in _NAMES.finditer(mark[3] or "") for x in m.groups() if x)
            opened.push(tag, (tag, *("." + w for w in _WORD.findall(names.lower()))))
    close()
    return found
