"""Pages as flat lists of block elements, with what a classifier can see of each."""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template iframe svg select textarea button title object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run along in a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img input".split()
)
#: Open elements that a start tag closes.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_PARAGRAPH = frozenset({"p"})

#: Words in class, id and role names that tell what an element is for.
MAIN_NAMES = frozenset("article articlebody content post entry story main text body prose copy hentry".split())
OTHER_NAMES = frozenset(
    "ad ads adv advert advertisement alert aside author banner bar bottom breadcrumb breadcrumbs byline colophon comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus follow foot footer form gdpr head header links login masthead menu "
    "meta modal nav navbar navigation newsletter notice pagination popup promo promoted rail recommended related replies reply responses "
    "search share sharing sidebar side signup social sponsor sponsored subscribe tags teaser toolbar top widget".split()
)

_TAG_GROUPS = (
    {"article", "main"}, {"div", "section"}, {"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl", "li", "dd", "dt"},
    {"table", "tbody", "tr", "td", "th"}, {"blockquote", "pre", "figure", "figcaption"}, {"nav", "menu"}, {"header"}, {"footer", "address"},
    {"aside"}, {"form", "fieldset"},
)


@dataclass
class Page:
    """Block elements in page order, each after its parent, and the pieces of text inside them.

    ``pieces`` holds ``(element, block, text)``; pieces of one block run on in one line.
    """

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    main: list[bool] = field(default_factory=lambda: [False])
    pieces: list[tuple[int, int, str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=lambda: [0])


def parse_page(source: str) -> Page:
    """The blocks of a page; tags may be unclosed, misplaced or broken off."""
    page = Page()
    stack, block, links, at, end = [0], 0, 0, 0, len(source)

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            page.pieces.append((stack[-1], block, text))
            if links:
                page.linked[stack[-1]] += len(text)

    while at < end:
        token = _TOKEN.search(source, at)
        if not token:
            add(source[at:])
            break
        add(source[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in HIDDEN:
            if not token[1] and not token[3].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                at = close.end() if close else end
            continue
        if tag == "br":
            add(" ")
        elif tag == "a":
            links = 0 if token[1] else 1
        elif tag in INLINE or tag in ("html", "head", "body"):
            pass
        elif token[1]:
            block += 1
            for k in range(len(stack) - 1, 0, -1):
                if page.tags[stack[k]] == tag:
                    del stack[k:]
                    break
        else:
            block += 1
            closes = _CLOSES.get(tag, _PARAGRAPH)
            while len(stack) > 1 and page.tags[stack[-1]] in closes:
                stack.pop()
            if tag not in VOID:
                found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(token[3])} if token[3] else {}
                page.main.append("data-main" in found)
                page.names.append(" ".join(found.get(x, "") for x in ("class", "id", "role")).lower())
                page.tags.append(tag)
                page.parents.append(stack[-1])
                page.linked.append(0)
                stack.append(len(page.tags) - 1)
    return page


_NAME_PARTS = re.compile(r"[a-z]+")


def node_features(page: Page) -> list[list[float]]:
    """Per element: its kind, name words, depth, the density of its subtree and how it compares with its siblings."""
    count = len(page.tags)
    own, marks, before = [0] * count, [0] * count, [0] * count
    seen, last = 0, -1
    for element, _, text in page.pieces:
        own[element] += len(text)
        marks[element] += text.count(",") + text.count(".")
    size, links, signs, below = own[:], page.linked[:], marks[:], [1] * count
    children: list[list[int]] = [[] for _ in range(count)]
    for i in range(count - 1, 0, -1):
        parent = page.parents[i]
        size[parent] += size[i]
        links[parent] += links[i]
        signs[parent] += signs[i]
        below[parent] += below[i]
    for i in range(1, count):
        children[page.parents[i]].append(i)
    for i in range(count):
        seen += own[last] if last >= 0 else 0
        before[i], last = seen, i
    whole = max(1, size[0])
    depth, good, bad, out = [0] * count, [0] * count, [0] * count, []
    place = [0] * count
    for siblings in children:
        for k, i in enumerate(siblings):
            place[i] = k
    for i in range(count):
        parent, tag = page.parents[i], page.tags[i]
        words = _NAME_PARTS.findall(page.names[i]) if page.names[i] else ()
        is_good, is_bad = sum(w in MAIN_NAMES for w in words), sum(w in OTHER_NAMES for w in words)
        boiler = tag in ("nav", "header", "footer", "aside", "form", "menu")
        if i:
            depth[i], good[i], bad[i] = depth[parent] + 1, good[parent], bad[parent]
        siblings = children[parent] if i else [0]
        k = place[i]
        left = size[siblings[k - 1]] if k else 0
        right = size[siblings[k + 1]] if k + 1 < len(siblings) else 0
        out.append([
            *(float(tag in group) for group in _TAG_GROUPS),
            is_good, is_bad, good[i], bad[i], depth[i],
            math.log1p(size[i]), size[i] / whole, size[i] / below[i], links[i] / max(1, size[i]), 100 * signs[i] / max(1, size[i]),
            own[i] / max(1, size[i]), len(children[i]), len(siblings), (k + 0.5) / len(siblings), math.log1p(left), math.log1p(right),
            size[i] / max(1, size[parent]), before[i] / whole,
        ])
        good[i] += is_good + (tag in ("article", "main"))
        bad[i] += is_bad + boiler
    return out
