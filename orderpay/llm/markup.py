"""Text blocks of an HTML page and the containers that hold them.

Made for pages as they come: open tags that nobody closes, stray end tags,
attributes without quotes. One pass over the tags, whatever their depth.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# A comment, or a tag with quoted or bare attributes, or another declaration.
_TAG = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*+>",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_TELLING = re.compile(r"class|id|role|hidden|style", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What stands in these is no markup, or not shown as part of the page.
_RAW = frozenset("script style title textarea noscript template iframe noembed noframes xmp svg math".split())
_CONTAINERS = frozenset("article main section div td center form".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address aside blockquote body caption dd details dialog dir dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6"
    " head header hgroup hr html legend li menu nav ol optgroup option p pre search summary table tbody tfoot th thead tr ul".split()
)
# A new element of the key ends an open one of the first group, unless one of the second lies between.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select", "datalist")),
    "a": (("a",), ("td", "th", "table")),
}
# Elements, roles and words in class names or ids that mark what is not the page's own text.
_ASIDE_TAGS = frozenset("nav header footer aside form dialog menu search button select datalist fieldset object canvas audio video".split())
_ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager"
    " pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social"
    " sponsor sponsored subscribe subscription teaser toolbar topbar widget".split()
)
# An article keeps its text if its names only tell what stands next to it.
_ASIDE_ARTICLES = frozenset("ad comment comments related replies reply teaser".split())
# Names such as has-sidebar describe the layout around an element.
_LAYOUT = frozenset("has with no without".split())


class Container(NamedTuple):
    """An element that holds blocks[begin:end]; `inside` is its parent's place in the list."""

    inside: int
    label: str
    begin: int
    end: int
    weight: int
    title: bool


@lru_cache(maxsize=20_000)
def _marks(tag: str, attributes: str) -> tuple[str, bool]:
    """The tag with its classes, numbers generalised, and whether it stands aside of the page's own text."""
    found = {n.lower(): a or b or c for n, a, b, c in _ATTRIBUTE.findall(attributes)} if _TELLING.search(attributes) else {}
    classes = found.get("class", "").split()
    label = ".".join([tag, *sorted({_NUMBER.sub("#", c) for c in classes})])
    hidden = "hidden" in found or found.get("aria-hidden", "").lower() == "true"
    hidden = hidden or "display:none" in found.get("style", "").replace(" ", "").lower()
    if hidden or tag in _ASIDE_TAGS and tag != "form" or found.get("role", "").lower() in _ASIDE_ROLES:
        return label, True
    if tag in ("html", "body", "main"):
        return label, False
    telling = _ASIDE_ARTICLES if tag == "article" else _ASIDE_WORDS
    for name in (*classes, found.get("id", "")):
        words = ["", *(w.lower() for w in _WORDS.findall(name))]
        if any(w in telling and before not in _LAYOUT for before, w in zip(words, words[1:])):
            return label, True
    return label, tag == "form"


def blocks_of(html: str) -> tuple[list[str], list[Container]]:
    """The text blocks outside menus, forms and the like, and the containers in page order; the first is the page.

    White space in a block is one space, also a line break. A form that wraps
    the article hides only what stands before it.
    """
    blocks: list[str] = []
    containers: list[list] = [[-1, "", 0, 0, 0, False]]
    # Open elements: tag, container, whether its text is left out.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    count: dict[str, int] = {}
    pieces: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                blocks.append(text)
                containers[stack[-1][1]][4] += max(len(text) - linked, 0)
            pieces.clear()
        linked = 0

    def pop(size: int) -> None:
        """Close open elements down to `size`."""
        while len(stack) > size:
            tag, own, _ = stack[-1]
            if tag in _BLOCKS:
                flush()
            stack.pop()
            count[tag] -= 1
            if own != stack[-1][1]:
                containers[own][3] = len(blocks)
                containers[stack[-1][1]][4] += containers[own][4]

    def close(tags: tuple[str, ...], barriers: tuple[str, ...]) -> None:
        if not (count.get(tags[0]) or count.get(tags[-1])):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                return pop(i)
            if stack[i][0] in barriers:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if count.get("a"):
                linked += len(text)

    while at < len(html):
        begin = html.find("<", at)
        if begin < 0:
            break
        add(html[at:begin])
        match = _TAG.match(html, begin)
        if not match:
            add("<")
            at = begin + 1
            continue
        at = match.end()
        ending, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            if tag in ("html", "body", "br", "p") and not (tag == "p" and count.get("p")):
                if tag == "p":
                    flush()
            elif tag in _BLOCKS:
                # Cells keep stray end tags to themselves.
                close((tag,), () if tag in ("table", "tr", "td", "th", "tbody", "thead", "tfoot") else ("table", "td", "th"))
            elif count.get(tag):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == tag:
                        pop(i)
                        break
                    if stack[i][0] in _BLOCKS:
                        break
            continue
        if tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            closed = html.find(">", end.start()) if end else -1
            # Drawings may close themselves; all others run to their end tag.
            if not (tag in ("svg", "math") and attributes.endswith("/")):
                at = closed + 1 if closed >= 0 else len(html)
            continue
        if tag in _BLOCKS:
            close(("p",), ("table", "td", "th", "button"))
            flush()
        if tag in _ENDS:
            close(*_ENDS[tag])
        if tag in _VOID:
            if tag == "br":
                add(" ")
            continue
        label, aside = _marks(tag, attributes)
        _, own, left_out = stack[-1]
        if tag in ("article", "main") and left_out and not aside:
            # A form around the whole page is not the kind of form to leave out.
            left_out = any(t != "form" and out and not before for (_, _, before), (t, _, out) in zip(stack, stack[1:]))
        if tag in _CONTAINERS and not (left_out or aside):
            containers.append([own, label, len(blocks), len(blocks), 0, False])
            own = len(containers) - 1
        elif tag == "h1" and not (left_out or aside):
            containers[own][5] = True
        stack.append((tag, own, left_out or aside))
        count[tag] = count.get(tag, 0) + 1
    add(html[at:])
    flush()
    pop(1)
    flush()
    containers[0][3] = len(blocks)
    return blocks, [Container(*c) for c in containers]
