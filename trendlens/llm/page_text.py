"""Main text of web pages by minimum-cut labelling.

A page is read as a row of text blocks. Each block gets a score from its own text and
from the elements around it: positive for article text, negative for everything that
surrounds articles. The scores are capacities of edges from the blocks to two
terminals; blocks that follow each other, or lie close to each other in the document
tree, are joined by edges that make it costly to label them differently. The minimum
cut is the best labelling of the whole page: a short line inside an article goes with
the paragraphs around it, and a long advert between two menus with the menus.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a text block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as text.
HIDDEN = frozenset(
    "script style template noscript head title svg iframe object select textarea button datalist annotation annotation-xml".split()
)
#: Hidden elements that never hold one of their own kind.
_FLAT = re.compile(r"<(/?)(noscript|iframe|select|button|datalist)\b[^>]*>", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that the next one of their kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
AROUND = frozenset("nav footer aside form menu dialog".split())
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
#: Whole class names and ids of what surrounds articles, with words that only say where or how.
AROUND_NAMES = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|sticky|primary|secondary|post|entry|blog|user|email|js)[-_]+)*"
    r"(?:ads?|adsense|advert\w*|sponsor\w*|promo\w*|banners?|cookies?|consent|gdpr|notices?|popups?|modal|overlay"
    r"|newsletter|subscri\w+|signup|side-?bar|widgets?|related|recommend\w*|shar(?:e|ing)|social|comments?|disqus|repl(?:y|ies)"
    r"|respond|breadcrumbs?|menu|nav|navbar|navigation|footer|header|masthead|topbar|copyright|login|search|pagination|pager|toolbar"
    r"|skip-?link|tags|hidden)"
    r"(?:[-_]*(?:ads?|area|bar|banner|block|box|buttons?|consent|container|content|footer|form|icons?|inner|items?|links?|lists?"
    r"|media|menu|notice|popup|posts?|section|signup|slot|stories|text|unit|widgets?|wrap(?:per)?|\d+))*"
)
MAIN_NAMES = re.compile(r"(?:^|[^a-z])(?:article\w*|post|story|entry|content|main|body-?text|post-?(?:body|content))(?:$|[^a-z])")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


#: What a name of what surrounds articles takes from the score of a block; long paragraphs
#: of an article around it outweigh it.
NAME_PENALTY = 3.5
#: The same for a paragraph that has such a name itself, whatever is around it.
OWN_NAME_PENALTY = 9.0
#: Characters in paragraphs that are enough to be an article of their own.
ARTICLE_CHARS = 200


class _Element:
    __slots__ = ("tag", "parent", "depth", "attrs", "prose", "trusted", "score")

    def __init__(self, tag: str, parent: _Element | None, attrs: dict[str, str | None]):
        self.tag, self.parent, self.attrs = tag, parent, attrs
        self.depth = parent.depth + 1 if parent else 0
        self.prose, self.trusted, self.score = 0, False, 0.0

    @property
    def role(self) -> str:
        return (self.attrs.get("role") or "").lower()

    @property
    def names(self) -> list[str]:
        return f"{self.attrs.get('class') or ''} {self.attrs.get('id') or ''}".lower().split()

    @property
    def named_around(self) -> bool:
        return any(AROUND_NAMES.fullmatch(n) for n in self.names)

    @property
    def unseen(self) -> bool:
        style = (self.attrs.get("style") or "").lower()
        return "hidden" in self.attrs or self.attrs.get("aria-hidden") == "true" or bool(_UNSEEN.search(style))

    @property
    def surrounds(self) -> bool:
        """Whether the element itself, not its name, says that it is no part of an article."""
        if self.tag in ("html", "body"):
            return self.unseen
        return self.unseen or self.tag in AROUND or self.role in AROUND_ROLES


def element_score(element: _Element, around: float) -> float:
    """What an element says about the text in it; ``around`` is what its parent says.

    Names do not count against a trusted element: one that holds the main article, or
    most of the text in paragraphs."""
    if element.surrounds:
        return -50.0
    if element.tag in ("html", "body"):
        return 0.0
    if around <= -50:
        return -50.0
    if element.tag in ("article", "main") or element.role in ("main", "article"):
        # A teaser or a comment can be an article too, inside what surrounds the main one.
        return around if around < 0 else 4.0
    if element.tag == "header" and around <= 0:
        return -20.0
    if element.named_around and not element.trusted:
        return min(around, -OWN_NAME_PENALTY if element.tag in ("p", "blockquote", "pre") else -NAME_PENALTY)
    if around >= 0 and MAIN_NAMES.search(" ".join(element.names)):
        return 4.0
    return around


def score_elements(elements: list[_Element], blocks: list[tuple[str, float, _Element]]) -> None:
    """Score all elements of a page, given in page order."""
    root, inner = elements[0], elements[1:]
    own: Counter[int] = Counter()  # characters of paragraphs right in an element
    titled: set[int] = set()  # elements around a title
    for text, linked, element in blocks:
        at = element if element.tag == "h1" else None
        while at and id(at) not in titled:
            titled.add(id(at))
            at = at.parent
        if linked < 0.5 and (element.tag in ("p", "blockquote", "pre") or len(text) >= 100):
            own[id(element)] += len(text)
    for e in reversed(elements):
        e.prose += own[id(e)]
        if e.parent and not e.surrounds:
            e.parent.prose += e.prose

    def trust_around(element: _Element | None) -> None:
        while element:
            element.trusted, element = True, element.parent

    def unnamed_text(trust: bool) -> int:
        """Characters of paragraphs that no name counts against."""
        free, named = own[id(root)], {id(root): False}
        for e in inner:
            named[id(e)] = outside[id(e)] or named[id(e.parent)] or (e.named_around and not (trust and e.trusted))
            free += 0 if named[id(e)] else own[id(e)]
        return free

    outside = {id(root): False}
    for e in inner:
        outside[id(e)] = outside[id(e.parent)] or e.surrounds
    # Reader comments can be longer than the article; only the article has the title.
    alone = unnamed_text(trust=False) < ARTICLE_CHARS
    found: dict[str, list[_Element]] = {"main": [], "article": []}
    for e in inner:
        e.trusted = 2 * e.prose > root.prose and (alone or id(e) in titled or not e.named_around)
        for kind in found:
            if kind in (e.tag, e.role) and not outside[id(e)] and not e.named_around:
                found[kind].append(e)
    trust_around(max(found["main"], key=lambda e: e.prose, default=None))
    # The longest article is the main one, unless there is more text that no name counts
    # against: then it is a teaser or a comment.
    longest = max(found["article"], key=lambda e: e.prose, default=root)
    if longest.prose >= unnamed_text(trust=True):
        trust_around(longest)
    for e in inner:
        e.score = element_score(e, e.parent.score)


class _Blocks(HTMLParser):
    """Text blocks of a page: (text, share of it in links, innermost block element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, _Element]] = []
        self.at = _Element("", None, {})
        self.elements = [self.at]
        self.text: list[str] = []
        self.linked = self.in_link = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, min(1.0, self.linked / len(text)), self.at))
        self.text, self.linked, self.in_link = [], 0, 0

    def leave(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of a name, if there is one."""
        own = self.at
        while own.parent and own.tag != tag and own.tag not in within:
            own = own.parent
        if own.tag == tag and own.parent:
            self.end_block()
            self.at = own.parent

    def handle_starttag(self, tag: str, attrs: Sequence[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.unseen += 1
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = 1
        elif tag in BLOCKS:
            if tag == "body":
                self.unseen = 0  # a head that was never closed
            if self.at.tag == "p" or tag in SELF_CLOSING:
                self.leave("p" if self.at.tag == "p" else tag, frozenset(("ul", "ol", "dl", "table")))
            self.end_block()
            if tag not in VOID:
                self.at = _Element(tag, self.at, dict(attrs))
                self.elements.append(self.at)

    def handle_startendtag(self, tag: str, attrs: Sequence[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.unseen = max(0, self.unseen - 1)
        elif tag == "a":
            self.in_link = 0
        elif tag in BLOCKS:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data.strip()) * self.in_link


def block_score(text: str, linked: float, element: _Element) -> float:
    """How much a block looks like article text (above 0) or not (below)."""
    score = element.score + min(len(text), 300) / 100 - 5 * linked - 1
    if element.tag in ("h1", "h2", "h3", "p", "blockquote", "pre"):
        score += 0.5
    if text[0] == "©":
        score -= 3
    return score


def nearness(a: _Element, b: _Element, most: int = 6) -> float:
    """1 for one element, falling with the number of steps between two in the tree."""
    steps = 0
    while a is not b and steps < most:
        if a.depth >= b.depth and a.parent:
            a = a.parent
        elif b.parent:
            b = b.parent
        steps += 1
    return 1 / (1 + steps)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the side of the source in a minimum cut.

    A node with a positive score hangs on the source, one with a negative score on the
    sink, and an edge costs its weight if it is cut. Flow is pushed along shortest
    paths, level by level, until none is left."""
    n = len(scores)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, forth: float, back: float) -> None:
        for x, y, r in ((a, b, forth), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(r)

    for k, s in enumerate(scores):
        connect(*((source, k) if s > 0 else (k, sink)), abs(s), 0.0)
    for a, b, w in edges:
        connect(a, b, w, w)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[x] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[k] >= 0 for k in range(n)]
        tried, path, x = [0] * (n + 2), [], source
        while True:
            if x == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                x = to[path[cut] ^ 1]
                del path[cut:]
            elif tried[x] < len(out[x]):
                e = out[x][tried[x]]
                if room[e] > 1e-9 and level[to[e]] == level[x] + 1:
                    path.append(e)
                    x = to[e]
                else:
                    tried[x] += 1
            elif path:
                x = to[path.pop() ^ 1]
                tried[x] += 1
            else:
                break


def without_unclosed(html: str) -> str:
    """A page without the start tags of hidden elements that never end. Such a tag would
    hide all text after it."""
    begun: dict[str, re.Match[str]] = {}
    unclosed = []
    for tag in _FLAT.finditer(html):
        name = tag[2].lower()
        before = begun.pop(name, None)
        if not tag[1]:
            begun[name] = tag
            unclosed += [before] if before else []
    at, parts = 0, []
    for tag in sorted([*unclosed, *begun.values()], key=lambda t: t.start()):
        parts.append(html[at : tag.start()])
        at = tag.end()
    return " ".join([*parts, html[at:]])


def main_text(html: str) -> str:
    """The main text of a page, a line for each block."""
    parser = _Blocks()
    parser.feed(without_unclosed(html))
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    score_elements(parser.elements, blocks)
    scores = [block_score(*b) for b in blocks]
    if any(s > 0 for s in scores) and any(s <= 0 for s in scores):
        edges, last = [], {}
        for k, (_, _, element) in enumerate(blocks):
            if k:
                edges.append((k - 1, k, 2 * nearness(blocks[k - 1][2], element)))
            around = id(element.parent)
            if last.get(around, k - 1) != k - 1:
                edges.append((last[around], k, 1.0))
            last[around] = k
        kept = minimum_cut(scores, edges)
    elif any(s > 0 for s in scores):
        kept = [True] * len(blocks)
    else:  # nothing stands out: a page of short lines
        kept = [element.score >= 0 and linked < 0.5 for _, linked, element in blocks]
    return "\n".join(b[0] for b, k in zip(blocks, kept, strict=True) if k)


def extract_main_text(pages: DataFrame, html_col: str, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of each page, its main ``text`` and ``n_chars``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds in page order. A null or empty page, or one without
    article text, has an empty text. Rows stay as they are otherwise, repeated ones
    too, and an empty table gives an empty result."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(len(keep))]
            yield pa.record_batch([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names)

    names = [f"c{k}" for k in range(len(keep))] + ["text"]
    given = pages.select(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(keep)), F.col(f"`{html_col}`").alias("html"))
    shape = ", ".join(f"c{k} {given.schema[k].dataType.simpleString()}" for k in range(len(keep))) + ", text string"
    shape = shape.removeprefix(", ")
    named = [F.col(f"c{k}").alias(c) for k, c in enumerate(keep)]
    return given.mapInArrow(extract, shape).select(*named, "text", F.length("text").cast("long").alias("n_chars"))
