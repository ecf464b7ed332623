"""Main text of web pages by paths that a site's pages agree on.

Each page names the container that holds nearly all of its prose, as a path of
tags and classes with numbers generalised.  The pages of a host vote on
these paths; then every page is read again at the article around the winning
path, so a title or an ending beside the main container is kept.  A page whose
own markup misleads (long comments, a short article) follows its site.

Tags, roles and names mark what surrounds articles.  An element that holds the
article itself is kept whatever its mark, and the votes say which ones those are.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.texts import slices, stored

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, or not shown as text.
RAW = frozenset("script style noscript template svg iframe textarea title object canvas math".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 pre li dt dd blockquote figcaption".split())
#: Elements and roles that surround articles, and those among them that may hold small articles of their own.
ASIDE = frozenset("nav aside footer form head button select dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
TEASERS = frozenset("aside footer head button select dialog menu contentinfo complementary alert".split())
#: Words in a class or id that name what surrounds an article.
LABELS = frozenset("""ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies
    consent notice notices alert popup modal newsletter subscribe signup nav navbar navigation menu breadcrumb breadcrumbs
    sidebar widget footer masthead comment comments disqus respond replies share sharing social related recommended
    pagination pager toolbar login search""".split())
#: Words that go with those and say no more about what an element holds.
NEUTRAL = frozenset("""area articles bar block body bottom box button buttons container count field group icons inner item items
    left link links list outer panel posts right section stories thread title top wrap wrapper""".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SHARE = 0.8
VOTES = 0.05
#: How sure a mark is that an element surrounds the article: one word of a longer name, or a form; a
#: whole name; what is navigation or hidden; what may hold teasers.
HINT, NAMED, APART, TEASER = 1, 2, 3, 4
#: Share of a page's prose from which an element is kept in spite of its mark.
KEPT = {HINT: 0.5, NAMED: 0.8}


def _named(names: str) -> int:
    """The mark that a class or id gives."""
    found = [{w.lower() for w in WORDS.findall(name)} for name in names.split()]
    return NAMED if any(f & LABELS and f <= LABELS | NEUTRAL for f in found) else HINT if any(f & LABELS for f in found) else 0


def _mark(name: str, found: dict[str, str], inside: bool) -> int:
    """The mark of an element with these attributes; ``inside`` an article a header belongs to it."""
    role = found.get("role", "")
    if name in TEASERS or role in TEASERS:
        return TEASER
    if (name == "nav" or (role in ROLES and role != "form") or "hidden" in found or found.get("aria-hidden") == "true"
            or "display:none" in found.get("style", "").replace(" ", "")):
        return APART
    return max(NAMED if name == "header" and not inside else 0, HINT if "form" in (name, role) else 0,
               _named(found.get("class", "")), _named(found.get("id", "")))


class Page:
    """Containers (``paths``, ``parents``, ``tags``, ``marks``) and the text blocks of a page.

    A block is a list of pieces, each with its container and whether it is a link's.
    Marked elements are containers too: whether they surround the article or
    hold it shows only when the whole page is read.
    """

    def __init__(self, html: str):
        self.paths, self.parents, self.tags, self.marks = ["html"], [-1], ["html"], [0]
        self._hinted: list[int] = []  # parts of an article with one such word in a longer name
        self.blocks: list[list[tuple[int, str, bool]]] = []
        self._text: list[tuple[int, str, bool]] = []
        stack: list[tuple[str, int, bool]] = [("html", 0, False)]  # tag, container, in a link
        at, end = 0, len(html)
        while at < end:
            tag = TAG.search(html, at)
            stop = tag.start() if tag else end
            if stop > at:
                self._text.append((stack[-1][1], html[at:stop], stack[-1][2]))
            if not tag:
                break
            at, name = tag.end(), (tag[2] or "").lower()
            if name in BLOCKS:
                self._close()
            elif name == "br":
                self._text.append((stack[-1][1], " ", True))
            if not name or name in VOID:
                continue
            if tag[1]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
                continue
            if name in RAW:
                if not tag[3].endswith("/"):
                    close = re.compile(rf"</{re.escape(name)}[^>]*(?:>|\Z)", re.I).search(html, at)
                    at = close.end() if close else end
                continue
            if name in BLOCKS:
                self._end_leaf(stack, name)
            self._open(stack, name, tag[3])
        self._close()
        if self._hinted:
            none = [False] * len(self.paths)
            every, prose = self._held(none, links=True), self._held(none, links=False)
            for i in self._hinted:  # a share price is text, links for sharing are not
                if 2 * prose[i] > every[i]:
                    self.marks[i] = 0

    @staticmethod
    def _end_leaf(stack: list[tuple[str, int, bool]], name: str) -> None:
        """A block ends an open paragraph, and a list item ends the one before it."""
        for i in range(len(stack) - 1, 0, -1):
            tag = stack[i][0]
            if tag == "p" or (tag == name and name in ("li", "dt", "dd", "tr", "td", "th")):
                del stack[i:]
                return
            if tag in BLOCKS:
                return

    def _open(self, stack: list[tuple[str, int, bool]], name: str, attributes: str) -> None:
        _, container, link = stack[-1]
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        mark, inside = 0, any(t[0] in ("article", "main") for t in stack)
        if name not in ("html", "body", "article", "main"):
            mark = _mark(name, found, inside)
        if mark or (name in BLOCKS and name not in LEAVES and name != "html"):
            label = ".".join([name, *sorted({re.sub(r"\d+", "#", c) for c in found.get("class", "").split()})])
            if mark and found.get("id"):  # marked elements are told apart by their id as well
                label += "@" + re.sub(r"\d+", "#", "".join(found["id"].split()))
            self.paths.append(f"{self.paths[container]} {label}")
            self.parents.append(container)
            self.tags.append(name)
            self.marks.append(mark)
            container = len(self.paths) - 1
            if mark == HINT and inside and "form" not in (name, found.get("role")):
                self._hinted.append(container)
        stack.append((name, container, link or name == "a"))

    def _close(self) -> None:
        if self._text:
            self.blocks.append(self._text)
        self._text = []

    def _held(self, out: list[bool], links: bool) -> list[int]:
        """Characters in each container, without those that are ``out``."""
        held = [0] * len(self.paths)
        for block in self.blocks:
            for container, text, link in block:
                if (links or not link) and not out[container]:
                    held[container] += len(" ".join(text.split()))
        for i in range(len(held) - 1, 0, -1):  # children follow their parents
            held[self.parents[i]] += held[i]
        return held

    def _out(self, kept: Collection[str]) -> list[bool]:
        """Per container: whether it lies in a marked element other than the ``kept`` paths."""
        out = [False] * len(self.paths)
        for i in range(1, len(out)):
            out[i] = out[self.parents[i]] or (self.marks[i] > 0 and self.paths[i] not in kept)
        return out

    def _above(self, at: int) -> Iterator[int]:
        """A container and all around it, from the inside."""
        while at >= 0:
            yield at
            at = self.parents[at]

    def kept(self) -> list[str]:
        """Paths of the marked elements that hold the page's article, its main part or most of its prose."""
        if not any(self.marks):
            return []
        prose = self._held([False] * len(self.paths), links=False)
        found: set[int] = set()
        mains = [i for i, tag in enumerate(self.tags) if tag == "main" and prose[i]]
        articles = [i for i, tag in enumerate(self.tags)
                    if tag == "article" and prose[i] and not any(self.marks[k] == TEASER for k in self._above(i))]
        for i, mark in enumerate(self.marks):
            if mark in KEPT and prose[i] > KEPT[mark] * prose[0] and not any(self.marks[k] >= APART for k in self._above(i)):
                around = set(self._above(i))
                # Long comments hold most of a page, too, but leave its article outside.
                if mark == HINT or not any(prose[k] > (prose[i] if k in around else 0) and i not in self._above(k)
                                           for k in (*mains, *articles)):
                    found.add(i)
        for anchors in (mains, articles):
            out = self._out({self.paths[i] for i in found})
            if anchors and all(out[i] for i in anchors):
                longest = max(anchors, key=lambda i: prose[i])
                # Beside longer text, articles in comments or in a part of the main text are not the page's own.
                beside = any(not out[i] for i in mains) or any(self.marks[k] == NAMED for k in self._above(longest))
                if anchors is mains or not beside or prose[longest] >= self._held(out, links=False)[0]:
                    found.update(self._above(longest))
        return sorted({self.paths[i] for i in found if self.marks[i]})

    def best(self) -> str | None:
        """The path of the smallest container with nearly all prose, then the marked paths to keep, a line each; None without any."""
        kept = self.kept()
        held = self._held(self._out(kept), links=True)
        at = 0
        for i in range(1, len(held)):
            if self.parents[i] == at and held[i] >= SHARE * held[0]:
                at = i
        return "\n".join([self.paths[at], *kept]) if held[0] else None

    def _whole(self, at: int, out: list[bool], prose: list[int]) -> int:
        """The container of the article that has most of its text in ``at``.

        That is the nearest article or main part, or the main part around it that has text of its own.  Without
        either it is the smallest container with all prose around; the body only if it has prose of its own.
        """
        own = {i for block in self.blocks for i, text, link in block if not link and not out[i] and text.strip()}
        around = list(self._above(at))
        named = [i for i in around if self.tags[i] in ("article", "main")]
        if named:
            return next((i for i in reversed(named) if i in own), named[0])
        for i in around:
            if prose[i] > prose[at] and (self.tags[i] not in ("html", "body") or i in own):
                at = i
        return at

    def text(self, votes: Sequence[str]) -> str:
        """The article around the first of these votes' paths that has text, else around the page's own best."""
        for vote in [*votes, self.best()]:
            path, *kept = (vote or "").split("\n")
            out, inside = self._out(kept), [False] * len(self.paths)
            prose = self._held(out, links=False)
            wanted = {self._whole(i, out, prose) for i, own in enumerate(self.paths) if own == path}
            for i in range(len(inside)):
                inside[i] = i in wanted or (i > 0 and inside[self.parents[i]])
            found = (" ".join(unescape("".join(text for i, text, _ in block if inside[i] and not out[i])).split()) for block in self.blocks)
            if whole := "\n\n".join(text for text in found if text):
                return whole
        return ""


def site_paths(pages: DataFrame) -> DataFrame:
    """Per host: the paths that at least one in twenty of its pages votes for, most votes first."""
    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            best = [Page(h or "").best() for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(best, pa.string())], ["host", "path"])

    counted = (pages.select("host", "html").mapInArrow(votes, "host string, path string")
               .where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes")))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    return (counted.withColumn("share", share).where(F.col("share") >= VOTES)  # so at most twenty a host
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path"))).alias("found"))
            .select(F.col("host").alias("site"), F.col("found.path").alias("paths")))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of every page.

    ``pages`` needs page_id, url and html; other columns are ignored.  Blocks
    are joined by an empty line, white space inside them becomes one space and
    character references are decoded.  Null and empty pages, and pages without
    prose, have an empty text.  Pages without a readable url form one site.
    Repeated rows are returned as often as they occur.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    named = pages.select("page_id", "url", F.col("html").cast("string"), host.alias("host"))
    sites = stored(site_paths(named), "site-paths")
    rows = named.join(sites, F.col("host") == F.col("site"), "left").select("page_id", "url", "html", "paths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [Page(h or "").text(p or ()) for h, p in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.mapInArrow(read, rows.select("page_id", "url", F.lit("").alias("text")).schema)
