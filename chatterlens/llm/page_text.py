"""Extract the main text of web pages by text-to-tag ratio.

The standard library's streaming parser turns a page into lines, one per block
element, each with its text and its number of tags.  The ratio of text to tags,
smoothed by a Gaussian over neighbouring lines, is split into two clusters (in
the manner of Weninger et al., "CETR", 2010): long running text and the rest.
The article is what ``article`` and ``main`` elements hold, if they hold nearly all
running text, with any such text outside them.  Elsewhere it is the innermost
region that holds the running text, with the paragraphs and headings next to it
up to a menu or another such element.  All its blocks are kept, short ones too,
except elements that say themselves that they are something else: menus, adverts,
forms, notices, reader comments and the like.  A form, class or id is only a hint
of that: it is not believed of most of the page's text, nor of words inside a block.

Defined results: a null or empty page, or one without text, gives an empty
text; unclosed and misnested tags are closed as browsers close them; repeated
rows get equal results; other columns are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol optgroup option p pre section summary table tbody "
    "tfoot thead tr ul".split())
REGIONS = frozenset("article body center div main section table td".split())
ARTICLES = frozenset(["article", "main"])
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that never hold an article's text.
OTHER_TAGS = frozenset(
    "aside audio button canvas dialog footer head iframe label legend menu nav noscript object script select style svg template "
    "textarea title video".split())
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Inline elements; their names count only where they hold a whole block.
INLINE = frozenset("a abbr b bdi bdo cite code em font i ins kbd mark q s small span strong sub sup time tt u var".split())
# Words in a class or id that name something other than the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice outbrain pager pagination popup "
    "promo promoted promotion recommended related replies respond share sharing sidebar signup social sponsor sponsored "
    "subscribe taboola widget widgets".split())
# Of these, the ones for what readers wrote, which may be longer than the article.
READER_NAMES = frozenset("comment comments disqus replies respond".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Elements of other content that end an article next to them; embedded ones may stand within it.
ENDS = frozenset("aside dialog footer form header menu nav".split())
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DECLARATIONS = re.compile(r"<!\[[^>]*>?")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
MOST_OF_TEXT = 0.9


def words_of(name: str) -> set[str]:
    return {n.lower() for n in _NAMES.findall(name)}


class Line(NamedTuple):
    text: str
    tags: int
    region: int
    heading: bool
    prose: bool  # has words outside links
    cut: bool  # an element that is no article stands before it


class Element(NamedTuple):
    tag: str
    region: int = 0
    out: bool = False  # never part of an article
    hinted: bool = False  # its name hints that it is none
    inline: frozenset[str] = frozenset()  # such names of inline elements around it, within its block


class _Lines(HTMLParser):
    """Collects a line per block outside the elements that are no article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.names: Counter[str] = Counter()
        self.parents, self.region_tags = [0], [""]
        self.region_hints: list[frozenset[str]] = [frozenset()]  # per region, its class and id names that speak against it
        self.lines: list[Line] = []
        self.prose = self.cut = self.link = False
        self.inline: frozenset[str] = frozenset()  # names of inline elements that hold the block's words so far
        self.plain = False  # whether the block has words outside them
        self.titles: list[int] = []  # the region of each first-level heading
        self.pieces: list[str] = []
        self.tags = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            region = self.open[-1].region
            if self.inline and not self.plain:
                region = self._region(region, "", self.inline)
            self.lines.append(Line(text, self.tags, region, any(self.names[h] for h in HEADINGS), self.prose, self.cut))
            self.tags, self.cut = 0, False
        self.prose = self.plain = False
        self.inline = frozenset()
        self.pieces.clear()

    def _region(self, parent: int, tag: str, hints: frozenset[str]) -> int:
        self.parents.append(parent)
        self.region_tags.append(tag)
        self.region_hints.append(hints)
        return len(self.parents) - 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all within it."""
        while self.names[tag]:
            if self.open[-1].hinted:
                self._flush()
            name = self.open.pop().tag
            self.names[name] -= 1
            self.link &= name != "a"
            if name == tag:
                return

    def _close_inline(self, tag: str) -> None:
        """Close ``tag`` unless a block stands open within it."""
        for element in reversed(self.open):
            if element.tag == tag:
                return self._close(tag)
            if element.tag in BLOCKS:
                return

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in OTHER_TAGS:
            return True
        if tag in ("html", "body", "main"):
            return False
        given = {k: v or "" for k, v in attrs}
        if tag == "header" and not any(self.names[t] for t in ARTICLES):
            return True
        if "hidden" in given or given.get("aria-hidden") == "true" or _HIDDEN.search(given.get("style", "")):
            return True
        return given.get("role") in OTHER_ROLES

    def _hints(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """The names in the element's class and id that hold a word for something other than the article."""
        if tag in ("html", "body", "main"):
            return frozenset()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id")).split()
        found = frozenset(n for n in names if not words_of(n).isdisjoint(OTHER_NAMES))
        # Each form is judged alone: one may wrap the page and hold others.
        return found | {f"form {len(self.parents)}"} if tag == "form" else found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.names["head"] and tag not in HEAD_TAGS and tag != "head":
            self._flush()
            self._close("head")
        if tag in BLOCKS:
            self._flush()
            if self.names["p"]:
                self._close("p")
            if tag == "article" and self.names["nav"]:
                self._close("nav")
        elif tag in ("br", "td", "th"):
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag == "a":
            self._close_inline("a")
            given = {k for k, _ in attrs}
            self.link = "href" in given or given.isdisjoint(("id", "name"))  # else it only marks a place
        _, region, out, _, inline = self.open[-1]
        if not out and self._left_out(tag, attrs):
            out = True
            self.cut |= tag in ENDS or dict(attrs).get("role") in OTHER_ROLES
        hints = frozenset() if out else self._hints(tag, attrs)
        if tag in INLINE:
            if not (self.names["pre"] or self.names["code"]):  # there, names tell the parts of a program
                inline |= hints
            hints = frozenset()
        elif tag in BLOCKS:
            inline = frozenset()
        if hints:
            self._flush()
        if (tag in REGIONS or hints) and not out:
            region = self._region(region, tag, hints)
        self.open.append(Element(tag, region, out, bool(hints), inline))
        self.names[tag] += 1
        if tag == "h1" and not out:
            self.titles.append(region)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._flush()
        if self.names[tag]:
            if tag in BLOCKS or tag in OTHER_TAGS or tag in REGIONS:
                self._close(tag)
            else:
                self._close_inline(tag)
        if tag == "a":
            self.link = False

    def handle_data(self, data: str) -> None:
        if self.open[-1].out:
            return
        self.pieces.append(data)
        if any(map(str.isalnum, data)):
            self.prose |= not self.link
            self.inline |= self.open[-1].inline
            self.plain |= not self.open[-1].inline


def running_text(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the cluster of high smoothed text-to-tag ratios.

    Ratios count by their logarithm, or one very long paragraph would be a cluster of its own.
    """
    ratios = np.log1p(ratios)
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    smooth = np.convolve(ratios, kernel, "full")[2:-2] / np.convolve(np.ones(len(ratios)), kernel, "full")[2:-2]
    low, high = smooth.min(), smooth.max()
    for _ in range(50):
        cut = (low + high) / 2
        upper = smooth >= cut
        if upper.all():
            break
        moved = smooth[~upper].mean(), smooth[upper].mean()
        if moved == (low, high):
            break
        low, high = moved
    return upper


def _sums(parser: _Lines, regions: list[int], amounts: np.ndarray) -> np.ndarray:
    """The lines' amounts summed over each region with all regions in it."""
    held = np.zeros(len(parser.parents))
    np.add.at(held, np.array(regions, dtype=int), amounts)
    # Regions are numbered in page order, so a region's parent has a smaller number.
    for region in range(len(held) - 1, 0, -1):
        held[parser.parents[region]] += held[region]
    return held


def _within(parser: _Lines, chosen: Callable[[int], bool]) -> np.ndarray:
    """Which regions are chosen or lie in a chosen one."""
    inside = np.zeros(len(parser.parents), dtype=bool)
    for region, parent in enumerate(parser.parents):
        inside[region] = chosen(region) or inside[parent]
    return inside


def _article_lines(parser: _Lines) -> list[Line]:
    """The lines outside the elements whose names tell that they are something else.

    A name says nothing if the elements that bear it hold most of the running
    text, as layout wrappers do.  Readers' comments may do so too; their names
    count unless the page's title or all its text is in there.
    """
    texts, tags, regions = zip(*(line[:3] for line in parser.lines))
    length = np.array([len(text) for text in texts], dtype=np.float64)
    held = _sums(parser, list(regions), length * running_text(length / np.maximum(1, tags)))
    everything = _sums(parser, list(regions), length)
    titles = _sums(parser, parser.titles, np.ones(len(parser.titles)))
    above: list[frozenset[str]] = [frozenset()]
    share, whole = Counter(), Counter()
    for region in range(1, len(held)):
        outer = above[parser.parents[region]]
        for name in parser.region_hints[region] - outer:
            share[name] += held[region] / held[0]
            whole[name] += titles[region] > 0 or everything[region] == everything[0]
        above.append(outer | parser.region_hints[region])
    void = {name for name, part in share.items()
            if part > 0.5 and (words_of(name).isdisjoint(READER_NAMES) or whole[name])}
    out = [False]
    for region in range(1, len(held)):
        hints = parser.region_hints[region]
        out.append(out[parser.parents[region]] or bool(hints) and hints.isdisjoint(void))
    kept, passed, cut = [], 0, False
    for line in parser.lines:
        if out[line.region]:
            passed, cut = passed + line.tags, cut or parser.region_tags[line.region] != ""
        else:
            kept.append(line._replace(tags=line.tags + passed, cut=line.cut or cut))
            passed, cut = 0, False
    return kept


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(_DECLARATIONS.sub("", html))
    parser.close()
    parser._flush()
    lines = _article_lines(parser) if parser.lines else []
    if not lines:
        return ""
    texts, tags, regions, headings, prose, _ = zip(*lines)
    length = np.array([len(text) for text in texts], dtype=np.float64)
    content = running_text(length / np.maximum(1, tags))
    if (content & prose).any():  # lines of links beside long text have high smoothed ratios too
        content &= prose
    running = length * content
    inside = {tag: _within(parser, lambda r, t=tag: parser.region_tags[r] == t)[list(regions)] for tag in ARTICLES}
    for tag in ("article", "main"):
        if running[inside[tag]].sum() >= MOST_OF_TEXT * running.sum():
            # Of the rest of a main element around articles, lists of links are no article.
            kept = inside[tag] | content | inside["main"] & (np.array(prose) | np.array(headings))
            first = int(np.argmax(kept))
            while first > 0 and headings[first - 1] and not lines[first].cut:
                first -= 1
                kept[first] = True
            return "\n\n".join(text for text, keep in zip(texts, kept) if keep)
    held = _sums(parser, list(regions), running)
    chosen = max(r for r in np.flatnonzero(held >= held[0] * (1 - 1e-9)) if r == 0 or parser.region_tags[r] in REGIONS)
    # No element may hold the article alone: then it reaches from its first running text to its last.
    alone = parser.region_tags[chosen] not in ("", "body")
    at = np.flatnonzero(_within(parser, lambda r: r == chosen)[list(regions)] & (alone | content))
    first, last = at[0], at[-1]
    while first > 0 and not lines[first].cut and (headings[first - 1] or prose[first - 1]):
        first -= 1
    while last + 1 < len(lines) and not lines[last + 1].cut and prose[last + 1]:
        last += 1
    return "\n\n".join(texts[first:last + 1])


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text`` and ``n_chars``; a map over rows, nothing is shuffled."""
    @F.arrow_udf("string")
    def article(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:  # one page at a time becomes a Python string
            yield pa.array((main_text(h.as_py()) for h in htmls), pa.string())

    found = pages.drop("text", "n_chars").withColumn("text", article("html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).drop("html")


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
