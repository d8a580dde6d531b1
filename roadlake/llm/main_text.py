"""The main text of web pages, found by the ratios of their tag paths.

Text nodes that share a path of tags from the root share a role in the page's
template: paragraphs hold long, punctuated text, menus and lists of links hold
many short pieces.  For every path the text length and the punctuation per node
are aggregated, smoothed over neighbouring nodes in page order and multiplied;
paths above a threshold hold content.  The element that encloses the content
nodes is then taken whole, so that headings and short paragraphs stay; an
article inside a ``main`` or another article brings all of that with it.

Elements that never hold main text (navigation, footers, scripts) do not take
part.  Forms and names such as "comments" or "right-sidebar" are only hints,
since a wrapper around the page or around each paragraph may have them too.
Those that hold a ``main`` or most of the text count as wrappers.  Any other one
around a text lowers the score of its path, and what it marks is left out if
none of its paths holds content.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadlake.llm.common import map_batches

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Elements that never hold main text.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer head iframe map menu nav noframes noscript object option script select style svg template textarea title video".split()
)

#: Roles of elements that never hold main text.
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())

#: Elements that belong to a form's controls where they stand in one.
CONTROLS = frozenset(["label", "legend", "output"])

#: First or last words of class names and ids that mark an element as something other than main text.
ASIDE_NAMES = frozenset(
    """ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment commentlist comments consent cookie
    cookies disclaimer disqus footer gdpr header masthead menu menus modal nav navbar navigation newsletter notice notices notification
    outbrain pager pagination popup promo promoted promotion related replies respond share sharing sidebar signup social sponsor
    sponsored subscribe subscription taboola teaser toolbar""".split()
)
#: Those of them that lists of other texts give to each one, so that many of them do not make a wrapper.
LIST_NAMES = frozenset("comment comments promoted related replies respond sponsored teaser".split())
#: Those of them that name an article's own title where it stands in an article, or beside words for one.
TITLE_NAMES = frozenset("banner header masthead".split())
ARTICLE_NAMES = frozenset("article content entry post story".split())
NOT_NAMES = frozenset("has no with without".split())

#: Elements that a page uses for its main text.
MAIN = frozenset(["article", "main"])
CLOSED_BY_SIBLING = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}

PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


def _set_aside(tag: str, attrs: dict[str, str | None], in_main: int) -> bool:
    """Whether an element never holds main text."""
    if tag in ASIDE or (tag == "header" and not in_main):
        return True
    return "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in ASIDE_ROLES


def _mark(tag: str, attrs: dict[str, str | None], in_main: int) -> str:
    """What marks an element as something other than main text: that it is a form, or a name; else nothing."""
    if tag in ("html", "body"):
        return ""
    if tag == "form" or (attrs.get("role") or "").lower() == "form":
        return "form"
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = [w.lower() for w in WORDS.findall(name)]
        if words and words[0] not in NOT_NAMES:
            found = ASIDE_NAMES.intersection((words[0], words[-1]))
            if found - TITLE_NAMES or (found and not in_main and not ARTICLE_NAMES.intersection(words)):
                return min(found & LIST_NAMES or found)
    return ""


class _Page(HTMLParser):
    """Text nodes of a page: (text, path, element, block), without those set aside."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[str, int, int, int]] = []
        self.paths: dict[tuple[int, str], int] = {}
        #: By element, each after the one that encloses it: that one, the nearest article around, whether in a link.
        self.parents, self.mains, self.links = [0], [0], [False]
        #: By element, the nearest marked one around it or itself.
        self.marks = [0]
        #: By marked element, what it has in common with others of its kind.
        self.kinds: dict[int, tuple[str, int]] = {}
        #: Marked elements that enclose a ``main``.
        self.wrappers: set[int] = set()
        self.stack = [(0, "", 0, False)]  # element, tag, path, set aside
        self.open: Counter[str] = Counter()
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block += 1
            self._close("p", until=("article", "body", "div", "section", "table", "blockquote", "li", "td"))
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        if tag in CLOSED_BY_SIBLING:
            self._close(tag, until=CLOSED_BY_SIBLING[tag])
        parent, _, path, aside = self.stack[-1]
        aside = aside or _set_aside(tag, dict(attrs), self.mains[parent]) or (tag in CONTROLS and self.open["form"] > 0)
        element = len(self.parents)
        mark = _mark(tag, dict(attrs), self.mains[parent])
        self.marks.append(element if mark else self.marks[parent])
        self.parents.append(parent)
        self.mains.append(element if tag in MAIN else self.mains[parent])
        self.links.append(tag == "a" or self.links[parent])
        if tag == "main" and not aside:
            self.wrappers.update(self.marks_around(element))
        path = self.paths.setdefault((path, tag), len(self.paths) + 1)
        if mark:
            self.kinds[element] = (mark, element if mark in LIST_NAMES else path)
        self.stack.append((element, tag, path, aside))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        self._close(tag)

    def _close(self, tag: str, until: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag``, unless one of ``until`` is nearer."""
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][1] == tag:
                self.open.subtract(x[1] for x in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i][1] in until:
                return

    def handle_data(self, data: str) -> None:
        element, _, path, aside = self.stack[-1]
        if not aside:
            self.nodes.append((data, path, element, self.block))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` like a comment, whatever it holds."""
        return self.parse_bogus_comment(i)

    def marks_around(self, element: int) -> Iterator[int]:
        """The marked elements around ``element`` and itself if marked, from the inside out."""
        mark = self.marks[element]
        while mark:
            yield mark
            mark = self.marks[self.parents[mark]]

    def hints(self) -> list[int]:
        """By element, how many marks are around it, without those of wrappers.

        Wrappers hold a ``main``, or are of the kind that holds most of the text.
        Text counts for the nearest mark around it, and in a list for its article
        there; links do not count.
        """
        nothing = ("", 0)
        sizes: Counter[tuple[tuple[str, int], int]] = Counter()
        for text, _, element, _ in self.nodes:
            if not self.links[element]:
                mark = self.marks[element] if self.marks[element] not in self.wrappers else 0
                kind = self.kinds.get(mark, nothing)
                sizes[kind, self.mains[element] if kind[0] in LIST_NAMES else 0] += len(text.strip())
        most, _ = max(sizes, key=lambda x: (sizes[x], x[0] == nothing, x), default=(nothing, 0))
        wrappers = self.wrappers.union(*(self.marks_around(mark) for mark, kind in self.kinds.items() if kind == most))
        found = [0]
        for element in range(1, len(self.parents)):
            found.append(found[self.parents[element]] + (self.marks[element] == element and element not in wrappers))
        return found

    def drop_marked(self, content: set[int]) -> None:
        """Drop the text in marked elements in which none of the elements ``content`` lies."""
        kept = {mark for element in content for mark in self.marks_around(element)}
        dropped = [False]
        for element in range(1, len(self.parents)):
            dropped.append(dropped[self.parents[element]] or (self.marks[element] == element and element not in kept))
        self.nodes = [x for x in self.nodes if not dropped[x[2]]]

    def outermost(self, article: int) -> int:
        """The last ``article`` or ``main`` on the way out from ``article``."""
        while around := self.mains[self.parents[article]]:
            article = around
        return article

    def within(self, amounts: dict[int, int]) -> list[int]:
        """By element, the sum of the amounts of all elements in it."""
        sums = [amounts.get(i, 0) for i in range(len(self.parents))]
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums


def content_paths(nodes: list[tuple[str, int, int]], threshold: float = 0.8, hint: float = 0.02) -> set[tuple[int, int]]:
    """The paths of (text, path, marks) nodes that hold content, as (path, marks).

    A path's score is its mean text length times its mean punctuation, both
    smoothed with the nodes before and after, and times ``hint`` for each mark
    around it; it must reach ``threshold`` standard deviations of all nodes'
    scores.
    """
    totals: dict[tuple[int, int], np.ndarray] = defaultdict(lambda: np.zeros(3))
    for text, *path in nodes:
        totals[*path] += (1, len(text), len(PUNCTUATION.findall(text)))
    ratios = np.array([totals[*path][1:] / totals[*path][0] for _, *path in nodes])
    edges = np.vstack([ratios[:1], ratios, ratios[-1:]])
    smooth = (edges[:-2] + 2 * ratios + edges[2:]) / 4
    scores = smooth[:, 0] * (1 + smooth[:, 1]) * np.array([hint**marks for _, _, marks in nodes])
    sums: dict[tuple[int, int], float] = defaultdict(float)
    for (_, *path), score in zip(nodes, scores):
        sums[*path] += score / totals[*path][0]
    return {path for path, score in sums.items() if score >= threshold * scores.std()}


def _content_roots(page: _Page, visible: list[tuple[str, int]], chosen: set[int]) -> set[int]:
    """The elements to take whole: articles with content, or else the element around all content.

    ``visible`` are the texts and their elements, ``chosen`` the elements on
    content paths.  Without an article that holds most of the content, the
    element grows to the one around it as long as most of the text gained is
    not links.
    """
    content: Counter[int] = Counter()
    text_in: Counter[int] = Counter()
    links_in: Counter[int] = Counter()
    for text, element in visible:
        text_in[element] += len(text)
        links_in[element] += len(text) * page.links[element]
        if element in chosen:
            content[element] += len(text)
    total = sum(content.values())
    if 2 * sum(n for element, n in content.items() if page.mains[element]) >= total:
        return {page.outermost(page.mains[element]) for element in content} - {0}
    root = max(i for i, n in enumerate(page.within(content)) if n == total)
    texts, links = page.within(text_in), page.within(links_in)
    while root and 2 * (links[page.parents[root]] - links[root]) <= texts[page.parents[root]] - texts[root]:
        root = page.parents[root]
    return {root}


def main_text(html: str | None) -> str:
    """The article of a page as text: one line per block, white space inside a block as one space."""
    page = _Page()
    page.feed(html or "")
    page.close()
    hints = page.hints()
    visible = [(text.strip(), path, element) for text, path, element, _ in page.nodes if text.strip()]
    if not visible:
        return ""
    paths = content_paths([(text, path, hints[element]) for text, path, element in visible])
    chosen = {element for _, path, element in visible if (path, hints[element]) in paths}
    page.drop_marked(chosen)
    roots = _content_roots(page, [(text.strip(), element) for text, _, element, _ in page.nodes if text.strip()], chosen)
    inside = [0 in roots]
    for element in range(1, len(page.parents)):
        inside.append(element in roots or inside[page.parents[element]])
    blocks: dict[int, list[str]] = defaultdict(list)
    for text, _, element, block in page.nodes:
        if inside[element]:
            blocks[block].append(text)
    return "\n".join(line for line in (" ".join("".join(parts).split()) for parts in blocks.values()) if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``text``: the main text of each row's ``html``, whole.

    NULL or empty html, and pages without main text, give an empty text.  An
    existing column named ``text`` is replaced; all others pass through, and
    every row, repeated or not, is treated on its own.
    """
    pages = pages.drop("text")
    columns = pages.columns
    schema = T.StructType([*pages.schema, T.StructField("text", T.StringType())])
    return map_batches(pages, lambda b: {c: b[c] for c in columns} | {"text": [main_text(x) for x in b["html"].to_pylist()]}, schema)
