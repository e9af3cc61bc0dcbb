"""Extract the main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the
share of characters and tags that belong to links.  The element whose children
have the largest sum of densities is the heart of the text.  The lowest density
on the way from there up to the body is the threshold for the parts that branch
off on that way, at every level.  The heart is taken as a whole, and so is an
article element around it, since its author says where the article ends.  Of a
main element only the inside is judged.

Elements that can't hold article text, such as menus, scripts or hidden parts,
are left out while the page is read.  So are those that an author named as an
advert, a comment and the like, unless an article or most of the page is inside.
A name can also only sound like that (``related-work``, ``has-sidebar``); such
parts, and forms, stay if anything in them is as dense as the way to the heart.

A page is read once from start to end, by HTML's rules for tags that were never
closed, so the time grows with its length whatever it holds.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_blocks import small_batches

#: Elements without text of their own kind.
LEFT_OUT = frozenset(
    "head title script style noscript template iframe object svg canvas nav footer aside button select textarea dialog menu".split()
)
#: Words in a class or id, and roles, that mark a part as no article text.
MARKED_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor banner cookie cookies consent notice popup modal overlay sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer comment comments disqus replies share sharing social related recommended promo "
    "newsletter subscribe subscription pagination widget complementary contentinfo search alert".split()
)
#: Elements that may stand in the head; any other, and any text, ends it.
IN_HEAD = frozenset("head title base link meta style script noscript template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold parts of a page rather than text, so a low density can rule them out.
CONTAINERS = frozenset("div section span table tbody tr center td header form fieldset ul ol dl details".split())
#: An opening tag ends these elements if one is open, up to the element that bounds the search.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

# Quotes count only around a whole value.  A tag that never ends takes the rest of the page, as in a browser.
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_INSIDE_TAG}>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_INSIDE_TAG})>|</?[a-zA-Z!?].*+",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PLAIN, DOUBTFUL, NAMED = range(3)


def _attributes(source: str) -> dict[str, str]:
    """Attribute values by lower-case name; of repeated names the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def _is_hidden(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element never holds article text or isn't shown."""
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    style = re.search(r"display\s*:\s*none", attributes.get("style", ""))
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or style is not None


def _mark(tag: str, attributes: dict[str, str]) -> int:
    """Whether an element is named as a part other than the article, or may only sound so."""
    if tag in ("html", "body", "main") or tag in HEADINGS:
        return PLAIN
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    words = {word.lower() for name in names for word in _WORD.findall(name)}
    if not words.isdisjoint(COMMENT_WORDS) or (tag != "article" and any(name.lower() in MARKED_WORDS for name in names)):
        return NAMED
    return DOUBTFUL if tag == "form" or (tag != "article" and not words.isdisjoint(MARKED_WORDS)) else PLAIN


class _Page:
    """The kept elements of a page in page order, and its text with the element that each part belongs to."""

    def __init__(self, source: str):
        self.tags, self.parents, self.texts, self.doubtful = ["html"], [-1], [], set()
        self._named: set[int] = set()
        # Of the open elements: number (-1 for one that is left out), tag, and the places of each tag.
        self._open, self._tags, self._places, self._left_out = [0], ["html"], {"html": [0]}, 0
        end = 0
        for token in _TOKEN.finditer(source):
            self._text(source[end : token.start()])
            end = token.end()
            if token[3]:
                tag = token[3].lower()
                if token[2]:
                    self._close((tag,), ())
                else:
                    self._start(tag, token[4])
        self._text(source[end:])
        if self._named:
            self._leave_out_named()

    def _leave_out_named(self) -> None:
        """Take out the elements named as other parts, and all inside them, but for those that frame the article or the page."""
        size = len(self.tags)
        chars, in_link, articles, out = [0] * size, [False] * size, [0] * size, [False] * size
        for node in range(1, size):
            in_link[node] = self.tags[node] == "a" or in_link[self.parents[node]]
        for node, text in self.texts:
            if text and not in_link[node]:
                chars[node] += len(text) - text.count(" ") - text.count("\n")
        for node in range(size - 1, 0, -1):
            articles[node] += self.tags[node] in ("article", "main") and node not in self._named
            chars[self.parents[node]] += chars[node]
            articles[self.parents[node]] += articles[node]
        place, tags, parents = [0] * size, ["html"], [-1]
        for node in range(1, size):
            parent = self.parents[node]
            is_frame = articles[node] > 0 or (articles[0] == 0 and chars[node] > chars[0] / 2)
            out[node] = out[parent] or (node in self._named and not is_frame)
            if not out[node]:
                place[node] = len(tags)
                tags.append(self.tags[node])
                parents.append(place[parent])
        self.texts = [(place[node], text) for node, text in self.texts if not out[node]]
        self.doubtful = {place[node] for node in self.doubtful if not out[node]}
        self.tags, self.parents = tags, parents

    def _text(self, text: str) -> None:
        if self._tags[-1] == "head" and text.strip():
            self._close(("head",), ())
        if text and self._left_out == 0:
            self.texts.append((self._open[-1], html.unescape(text)))

    def _start(self, tag: str, source: str) -> None:
        if tag not in IN_HEAD:
            self._close(("head",), ())
        if tag in ("html", "body") and self._places.get(tag):
            return
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif tag in BLOCKS:
            self._close(("p",), ("td", "th", "table", "button"))
        if tag in VOID:
            if self._left_out == 0:
                self.texts.append((self._open[-1], "\n" if tag != "hr" else None))
                self._add(tag)
            return
        node = -1
        if self._left_out == 0:
            attributes = _attributes(source) if source else {}
            if not _is_hidden(tag, attributes, bool(self._places.get("article") or self._places.get("main"))):
                node = self._add(tag)
                mark = _mark(tag, attributes)
                if mark:
                    (self._named if mark == NAMED else self.doubtful).add(node)
                if tag in BLOCKS:
                    self.texts.append((node, None))
        self._left_out += node < 0
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(node)
        self._tags.append(tag)

    def _add(self, tag: str) -> int:
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        return len(self.tags) - 1

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places.get(tag)), default=0)

    def _close(self, tags: Iterable[str], bounds: Iterable[str]) -> None:
        """Close the innermost open element named in ``tags``, and all inside it, unless one of ``bounds`` is in between."""
        depth = self._innermost(tags)
        if not depth or self._innermost(bounds) > depth:
            return
        while len(self._open) > depth:
            node, tag = self._open.pop(), self._tags.pop()
            self._places[tag].pop()
            if node < 0:
                self._left_out -= 1
            elif tag in BLOCKS:
                self.texts.append((node, None))


def _densities(page: _Page) -> list[float]:
    """Composite text density of every element."""
    size = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * size, [0] * size, [0] * size, [0] * size
    for node, text in page.texts:
        if text:
            chars[node] += len(text) - text.count(" ") - text.count("\n")
    for node in range(size - 1, 0, -1):
        if page.tags[node] == "a":
            link_chars[node], link_tags[node] = chars[node], link_tags[node] + 1
        parent = page.parents[node]
        chars[parent] += chars[node]
        tags[parent] += tags[node] + 1
        link_chars[parent] += link_chars[node]
        link_tags[parent] += link_tags[node]
    share = link_chars[0] / max(chars[0], 1)
    out = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags, strict=True):
        density = c / max(t, 1)
        if share and c:
            base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
            density *= max(0.0, math.log(c / max(lc, 1) * max(t, 1) / max(lt, 1))) / math.log(base)
        out.append(density)
    return out


def _chosen(page: _Page) -> list[bool]:
    """Which elements belong to the main text."""
    density, size = _densities(page), len(page.tags)
    sums = [0.0] * size
    for node in range(1, size):
        sums[page.parents[node]] += density[node]
    heart = max(range(size), key=lambda node: (sums[node], -node))
    path = [heart]
    while path[-1] > 0:
        path.append(page.parents[path[-1]])
    top = next((k for k, node in enumerate(path) if page.tags[node] in ("article", "main")), len(path) - 1)
    path = path[: top + 1]
    threshold = min((density[node] for node in path if page.tags[node] not in ("html", "body")), default=0.0)
    densest = density.copy()
    for node in range(size - 1, 0, -1):
        densest[page.parents[node]] = max(densest[page.parents[node]], densest[node])
    judged = set() if page.tags[path[-1]] == "article" else set(path[1:])
    taken = [path[-1] == 0] * size
    for node in range(1, size):
        parent = page.parents[node]
        taken[node] = node == path[-1] or taken[parent]
        if parent in judged and page.tags[node] in CONTAINERS:
            taken[node] = density[node] >= threshold
        if node in page.doubtful and node not in path:
            taken[node] = taken[node] and densest[node] >= threshold
    return taken


def main_text(source: str | None) -> str:
    """The main text of a page: blocks in page order with an empty line between, white space inside a block as one space.

    A page without such text gives an empty string, and so does NULL.
    """
    page = _Page(source or "")
    taken = _chosen(page)
    blocks, parts = [], []
    for node, text in [*page.texts, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(parts).split()))
            parts = []
        elif taken[node]:
            parts.append(text)
    return "\n\n".join(filter(None, blocks))


def extract_pages(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns in ``keep`` of every page, with ``text`` and ``n_chars`` (its code points).

    Every row gives a row, repeated ones too; a NULL page has an empty text.  Other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "source"):
            texts = [main_text(source) for source in batch.column("source").to_pylist()]
            columns = [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "n_chars"])

    rows = pages.select(F.col(html_col).alias("source"), *keep)
    fields = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in rows.schema[1:])
    return rows.mapInArrow(extract, f"{fields}text string, n_chars long")


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
