"""The main text of web pages, found by composite text density.

The density of a DOM node is its characters per tag, lowered by the share of them
that lies in links. Article text gives a node many dense children, so the node
with the highest sum of its children's densities holds the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.shipping import ship_package

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|iframe|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
    |<[!?/][^>]*+>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_QUOTE_OR_END = re.compile("[>\"']")
# The last two alternatives step over the values of other attributes.
_HINT = re.compile(
    r"""\b(class|id|role|aria-hidden|style)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))|(\bhidden\b)|"[^"]*+"|'[^']*+'""",
    re.IGNORECASE,
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
# A new one of these ends an open one of the same group beside it.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
_NOT_TEXT = set("nav footer aside form button dialog menu head datalist fieldset svg math object select".split())
# In these, a tag that ends in "/>" has no content.
_DRAWINGS = {"svg", "math"}
_ROLES = set("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split())
_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside footer masthead toolbar"
    " cookie cookies consent gdpr notice notices notification popup modal overlay newsletter subscribe subscription signup paywall"
    " share sharing social related recommended widget".split()
)
_COMMENTS = set("comment comments commentlist disqus respond replies".split())
# Parts of names that say where something is or how it is built, not what it is.
_PLACES = set("list box bar area block section container wrapper wrap inner left right top bottom main site page link links item items button buttons".split())
_HEADS = {"header", "site-header", "page-header", "top-header"}


# How a node is judged by its tag and attributes. One that is likely boilerplate is
# kept after all if nearly the whole page is in it, as in a page-wide form.
_TEXT, _LIKELY, _SURE = range(3)
_NEARLY_ALL = 0.8


def _judge_name(name: str, in_article: bool) -> int:
    """What a class or id says; in an article all parts of it must agree."""
    parts = [p for p in re.split("[-_]+", name) if p]
    known = _NAMES | _COMMENTS
    whole = all(p in known or p in _PLACES for p in parts) and not known.isdisjoint(parts)
    if not whole and (in_article or known.isdisjoint(parts[:2])) and (in_article or name not in _HEADS):
        return _TEXT
    return _LIKELY if _COMMENTS.isdisjoint(parts) else _SURE


def _judge(tag: str, attributes: str, in_article: bool) -> int:
    if tag in ("form", "fieldset"):
        return _LIKELY
    if tag in _NOT_TEXT or (tag == "header" and not in_article):
        return _SURE
    found = _TEXT
    if not attributes or tag in ("html", "body", "main", "article"):
        return found
    for name, a, b, c, hidden in _HINT.findall(attributes):
        value = (a or b or c).lower()
        name = name.lower()
        if hidden or (name == "aria-hidden" and value == "true"):
            return _SURE
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return _SURE
        if name == "role" and value in _ROLES:
            found = max(found, _LIKELY if value == "form" else _SURE)
        if name in ("class", "id"):
            found = max([found, *[_judge_name(word, in_article) for word in value.split()]])
    return found


class _TagEnds:
    """Finds where tags end, in time that grows with the length of the page only.

    A ">" in a quoted value does not end a tag. If that leaves a tag without an
    end, a quote was not closed, and the tag ends at its first ">". The quotes
    passed on the way are remembered, as every tag that meets one ends like that.
    """

    def __init__(self, source: str):
        self._source, self._last = source, {q: source.rfind(q) for q in "\"'"}
        self._unclosed: set[int] = set()

    def after(self, start: int) -> int:
        """The place of the ">" that ends the tag whose attributes begin at ``start``."""
        at, passed = start, []
        while found := _QUOTE_OR_END.search(self._source, at):
            quote = found.start()
            if found[0] == ">":
                return quote
            passed.append(quote)
            if quote in self._unclosed or quote == self._last[found[0]]:
                break
            at = self._source.index(found[0], quote + 1) + 1
        self._unclosed.update(passed)
        return self._source.index(">", start)


class _Page:
    """The elements of a page in document order, with their text."""

    def __init__(self, source: str):
        self.parent, self.tag, self._judged = [-1], ["body"], [_TEXT]
        self.texts: list[tuple[int, int, str]] = []  # node, block, text
        self._in_article = [False]
        self._open, self._block, self._names = [0], 0, Counter(["body"])
        at, open_end = 0, False
        # Nothing after the last ">" is a whole tag; a tag begun there is dropped.
        marked_up = source.rfind(">") + 1
        ends = _TagEnds(source[:marked_up])
        while token := _TOKEN.search(source, at, marked_up):
            if token.start() > at:
                self._text(source[at : token.start()])
            at = token.end()
            tag = token["tag"]
            if not tag:
                open_end = at == marked_up and not re.search(r"-->\Z|</[a-z]+\s*>\Z|\A<[!?/][^-]", token[0][:3] + token[0][-20:], re.IGNORECASE)
                continue
            tag, end = tag.lower(), ends.after(at)
            attributes, at = source[at:end], end + 1
            if tag not in _INLINE:
                self._block += 1
            if token["end"]:
                self._close(tag)
            elif tag in ("html", "body"):
                continue
            else:
                self._start(tag, attributes)
        if at < len(source) and not open_end:
            self._text(re.split("<[A-Za-z/!?]", source[at:], maxsplit=1)[0])
        self.skipped = self._skipped()
        self.texts = [t for t in self.texts if not self.skipped[t[0]]]

    def _skipped(self) -> list[bool]:
        """Nodes in boilerplate, once it is known how much of the page each one holds."""
        n = len(self.tag)
        surely, chars = [False] * n, [0] * n
        for i in range(1, n):
            surely[i] = surely[self.parent[i]] or self._judged[i] == _SURE
        for node, _, text in self.texts:
            chars[node] += 0 if surely[node] else len(text.strip())
        for i in range(n - 1, 0, -1):
            chars[self.parent[i]] += chars[i]
        skipped = list(surely)
        for i in range(1, n):
            small = chars[i] < _NEARLY_ALL * chars[0]
            skipped[i] = surely[i] or skipped[self.parent[i]] or (self._judged[i] == _LIKELY and small)
        return skipped

    def _text(self, text: str) -> None:
        self.texts.append((self._open[-1], self._block, html.unescape(text)))

    def _leave(self, depth: int) -> None:
        self._names.subtract(self.tag[i] for i in self._open[depth:])
        del self._open[depth:]

    def _close(self, tag: str) -> None:
        if not self._names[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tag[self._open[depth]]
            if name == tag:
                self._leave(depth)
                return
            if tag in _INLINE and name not in _INLINE:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
        if tag in _EMPTY:
            self._add(tag, _TEXT)
            return
        if tag not in _INLINE:
            # A block ends an open paragraph, with whatever was left open in it.
            for depth in range(len(self._open) - 1, 0, -1):
                name = self.tag[self._open[depth]]
                if name == "p":
                    self._leave(depth)
                    break
                if name not in _INLINE:
                    break
        if tag in _SIBLINGS:
            for depth in range(len(self._open) - 1, 0, -1):
                name = self.tag[self._open[depth]]
                if name in _SCOPES.get(tag, ()):
                    break
                if name in _SIBLINGS[tag]:
                    self._leave(depth)
                    break
        up = self._open[-1]
        node = self._add(tag, _judge(tag, attributes, self._in_article[up]))
        in_drawing = tag in _DRAWINGS or any(self._names[d] for d in _DRAWINGS)
        if not (in_drawing and attributes.endswith("/")):
            self._open.append(node)
            self._names[tag] += 1

    def _add(self, tag: str, judged: int) -> int:
        self.parent.append(self._open[-1])
        self._in_article.append(self._in_article[self._open[-1]] or tag in ("article", "main"))
        self.tag.append(tag)
        self._judged.append(judged)
        return len(self.tag) - 1


def _densities(page: _Page) -> list[float]:
    n = len(page.tag)
    chars, link_chars, tags, links = [0] * n, [0] * n, [1] * n, [int(t == "a") for t in page.tag]
    for node, _, text in page.texts:
        chars[node] += len("".join(text.split()))
    for i in range(n - 1, 0, -1):
        if page.skipped[i]:
            continue
        if page.tag[i] == "a":
            link_chars[i] = chars[i]
        up = page.parent[i]
        chars[up] += chars[i]
        link_chars[up] += link_chars[i]
        tags[up] += tags[i]
        links[up] += links[i]
    body_share = link_chars[0] / max(1, chars[0])
    out = []
    for c, linked, t, a in zip(chars, link_chars, tags, links):
        linked, plain = max(1, linked), max(1, c - linked)
        base = math.log(c / plain * linked + body_share * c + math.e)
        out.append(c / t * max(0.0, math.log(max(1.0, c / linked * t / max(1, a)))) / math.log(base) if c else 0.0)
    return out


def main_text(source: str | None) -> str:
    """The main text of one page; see ``extract_pages``."""
    if not source:
        return ""
    page = _Page(source)
    density = _densities(page)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        if not page.skipped[i]:
            sums[page.parent[i]] += density[i]
    best = max(range(len(sums)), key=sums.__getitem__)
    path = [best]
    while path[-1]:
        path.append(page.parent[path[-1]])
    threshold = min(density[i] for i in path)
    # An article belongs together, with its headline and all its sections.
    top = max((k for k, i in enumerate(path) if page.tag[i] in ("article", "main")), default=0)
    keep, above = [False] * len(density), set(path[top + 1 :])
    keep[path[top]] = True
    for i in range(1, len(density)):
        if i not in above:
            keep[i] = keep[i] or keep[page.parent[i]] or (page.parent[i] in above and density[i] >= threshold > 0)
    blocks, last = [], None
    for node, block, text in page.texts:
        if keep[node]:
            if block != last:
                blocks.append([])
                last = block
            blocks[-1].append(text)
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    Navigation, headers and footers of the site, sidebars, notices, adverts,
    forms, scripts, styles and reader comments are left out. Each block of text
    is a line, with character references decoded and white space made single.

    * A NULL or empty page, or one without text, gives an empty text.
    * Unclosed and misplaced tags are closed where the next block begins.
    * Other columns are ignored; every row gives one row.
    """
    ship_package()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type, url_type = (rows.schema[c].dataType.simpleString() for c in ("page_id", "url"))
    return rows.mapInArrow(extract, f"page_id {id_type}, url {url_type}, text string")
