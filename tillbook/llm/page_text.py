"""Main text of web pages by composite text density.

Every element has a density: characters per tag, adjusted for how much of it is links.
The element whose children's densities have the largest sum holds the article; it is
widened to the outermost element around it that is at least as dense as the page's body,
so headings beside the text are not lost.  Elements that never belong to an article, such
as menus and scripts, are left out from the start.  Names like "sidebar" say so for containers,
if the page has its text elsewhere: a layout "with-sidebar" may hold the whole article.  Headings,
paragraphs and sections are often named after what they tell, so less counts there.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that are no article text wherever they stand.
OUTSIDE = frozenset(
    "nav footer aside form script style noscript template iframe svg canvas object button select textarea dialog menu head title".split()
)
#: Elements that hold others.  A word in their class or role may say the same; for others, only a whole name does.
CONTAINERS = frozenset("address center details div dl fieldset header ol section table ul".split())
#: These words.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice popup promo related reviews share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_ROOTS = frozenset("html body article main".split())
#: Elements marked alike hold the article if they have this many times the text of all that is not marked.
WRAPPED = 4
#: An open element that the second kind of tag ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")
_NO_LETTERS = re.compile(r"[^a-z]+")


class PageTree(HTMLParser):
    """Elements in page order, with the text pieces and the blocks that these belong to.

    Names in ``wrappers`` mark nothing.
    """

    def __init__(self, html: str, wrappers: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        #: Characters outside links, by the names that hide them (none: not hidden) and whether an article holds them.
        self.plain: Counter[tuple[frozenset[str], bool]] = Counter()
        self.tags, self.parents, self.ends = ["#page"], [-1], [0]
        self.chars, self.link_chars, self.tag_counts, self.link_tags = [0], [0], [0], [0]
        #: Tag, node, names that hide the element (None: it is no article text in any case), whether it is in an article, in a link.
        self.open: list[tuple[str, int, frozenset[str] | None, bool, bool]] = [("#page", 0, frozenset(), False, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[tuple[int, int, str]] = []
        self.block = 0
        self.feed(html)
        self.close()
        while self.open:
            self._pop()

    def _pop(self) -> None:
        tag, node, *_ = self.open.pop()
        self.open_tags[tag] -= 1
        self.ends[node] = len(self.tags)

    def _close(self, tags: frozenset | set, until: frozenset | set) -> None:
        """End the innermost open element of ``tags``, unless one of ``until`` stands between."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth][0]
            if tag in tags:
                while len(self.open) > depth:
                    self._pop()
                return
            if tag in until:
                return

    def _marks(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> frozenset[str]:
        """Those of an element's names that say it is no article text.

        An id is often made from a heading.  It never hides a heading or a paragraph, and a
        section, or anything in an article, only if the whole id is such a word.
        """
        found = set()
        for kind, value in attrs:
            if kind not in ("class", "id", "role") or not value or kind == "id" and tag not in CONTAINERS:
                continue
            by_word = tag in CONTAINERS and not (kind == "id" and (in_article or tag == "section"))
            for name in value.lower().split():
                if name in MARKS or by_word and not MARKS.isdisjoint(_NO_LETTERS.split(name)):
                    found.add(name)
        return frozenset(found) - self.wrappers

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._close({"p"}, BLOCKS)
        if tag in _ENDED_BY:
            self._close({t for t, by in _ENDED_BY.items() if tag in by}, {"ul", "ol", "dl", "table", "select"})
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        _, parent, hidden, in_article, linked = self.open[-1]
        if hidden is not None:
            unseen = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
            if tag in OUTSIDE or unseen or tag == "header" and not in_article:
                hidden = None
            elif tag not in _ROOTS and attrs and (marks := self._marks(tag, attrs, in_article)):
                hidden, in_article = None if hidden else marks, False
        seen = hidden is not None and not hidden
        if seen:
            self.tags.append(tag)
            self.parents.append(parent)
            for numbers in (self.ends, self.chars, self.link_chars, self.tag_counts, self.link_tags):
                numbers.append(0)
            parent = len(self.tags) - 1
        self.open.append((tag, parent, hidden, in_article or tag in ("article", "main"), linked or tag == "a"))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if tag not in VOID:
            self._close({tag}, BLOCKS - {tag, "p", "li"} if tag not in BLOCKS else {"article", "main", "body"} - {tag})

    def handle_data(self, data: str) -> None:
        _, node, hidden, in_article, linked = self.open[-1]
        if hidden is None:
            return
        size = len(_SPACE.sub("", data))
        if not linked:
            self.plain[hidden, in_article] += size
        if not hidden:
            self.pieces.append((node, self.block, data))
            self.chars[node] += size
            if linked:
                self.link_chars[node] += size

    def wrapping(self) -> frozenset[str]:
        """Names that hide the article itself, if any do; the text of article and main elements decides if there is some."""
        sizes = {names: n for (names, in_article), n in self.plain.items() if in_article and n}
        if not sizes:
            for (names, _), n in self.plain.items():
                sizes[names] = sizes.get(names, 0) + n
        largest = max(sizes, key=sizes.__getitem__, default=frozenset())
        return largest if sizes.get(largest, 0) > WRAPPED * sizes.get(frozenset(), 0) else frozenset()

    def densities(self) -> list[float]:
        """Composite density per element, after adding up counts from the leaves to the root."""
        for node in range(len(self.tags) - 1, 0, -1):
            parent = self.parents[node]
            self.chars[parent] += self.chars[node]
            self.link_chars[parent] += self.link_chars[node]
            self.tag_counts[parent] += self.tag_counts[node] + 1
            self.link_tags[parent] += self.link_tags[node] + (self.tags[node] == "a")
        chars, links = max(self.chars[0], 1), self.link_chars[0]
        out = []
        for c, t, lc, lt in zip(self.chars, self.tag_counts, self.link_chars, self.link_tags):
            t = max(t, 1)
            base = math.log(c / max(c - lc, 1) * lc + links / chars * c + math.e)
            inner = max(c / max(lc, 1) * t / max(lt, 1), 1.0)
            out.append(c / t * math.log(inner) / math.log(max(base, math.e)) if c else 0.0)
        return out


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line, white space inside a block made one space."""
    tree = PageTree(html or "")
    while names := tree.wrapping():
        tree = PageTree(html or "", tree.wrappers | names)
    density = tree.densities()
    sums = [0.0] * len(density)
    for node in range(1, len(density)):
        sums[tree.parents[node]] += density[node]
    best = max(range(len(sums)), key=sums.__getitem__)
    body = next((i for i, tag in enumerate(tree.tags) if tag == "body"), 0)
    node = best
    while (node := tree.parents[node]) > body:
        if density[node] >= density[body] or tree.tags[node] in ("article", "main"):
            best = node
    blocks: dict[int, list[str]] = {}
    for node, block, data in tree.pieces:
        if best <= node < tree.ends[best]:
            blocks.setdefault(block, []).append(data)
    lines = (_SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            texts = [main_text(html.as_py()) for html in part.column(2)]
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"]
            )


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html).

    A NULL or empty page, and one without an article, has an empty text.  Broken markup is
    read as far as it goes.  Rows are handled one by one; an empty table gives an empty result.
    """
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )
