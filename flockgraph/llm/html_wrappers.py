"""Main text of web pages by wrappers inferred for each host.

Pages of a host mostly come from one template.  Their token streams (tags and
texts) are aligned one after the other: what matches stays, a part that some
pages lack becomes optional, neighbours of the same kind become a repeated
group, and differing texts become slots.  The result is a regular expression
without unions, the host's wrapper (after Crescenzi et al., "RoadRunner", 2001).
It tells where the articles stand: in the part with most of the text that varies.
Within that part only elements whose tag or class names a menu, an advert and so on
are set aside; texts stay even if all pages of the host have them.

Wrappers merge in any grouping, so each task aligns the pages it reads, and only
these partial wrappers, a few kilobytes each, are shuffled by host.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockgraph.llm.url_filter import host_of
from flockgraph.operators.iterate import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?][^>]*>", re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby s samp "
              "small span strike strong sub sup time tt u var br wbr".split())
#: Elements that end an open one of the same set, besides those that end a paragraph.
_SIBLINGS = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})
_CONTAINERS = {"ul", "ol", "dl", "table", "select"}

#: Elements, and names in classes, ids and roles, that hold no part of an article.
_ASIDE_TAGS = set("head nav footer aside form button select dialog menu object svg canvas video audio".split())
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent notice notices alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "footer contentinfo complementary comment comments disqus reply replies respond related recommended share "
    "sharing social subscribe newsletter signup login search toolbar pagination pager".split())
#: Words that say nothing by themselves: ``related-posts`` is a name like ``related``, ``related-work`` is not.
_PLAIN_WORDS = set(
    "area bar block body bottom box button buttons container content footer form global group head header holder "
    "icon icons inner item items left link links list main message outer page panel post posts primary right row "
    "secondary section site story text title top unit widget widgets wrap wrapper".split())
_PAGE_HEADER = {"header", "masthead"}
#: An article is set aside for these names only, and the page's frame for none.
_ASIDE_ARTICLES = {"comment", "comments", "reply", "replies", "related", "ad", "advert", "sponsored", "promo"}
_FRAME = {"html", "body", "main"}
#: Elements whose ids are names of boxes; other ids are mostly anchors, made of a heading's words.
_BOXES = {"div", "ul", "ol", "table"}
#: Elements whose text runs on through the inline elements in them, whatever these are called.
_PROSE = re.compile("(p|h[1-6]|li|d[dt]|t[dh]|blockquote|pre|figcaption|caption|address|summary)( |$)")
#: Different children of an element beyond which their order tells no more.
_MOST_CHILDREN = 64


class Element:
    """A tag in a page or wrapper.

    ``text`` is the text of everything in it, or a slot (``None``) if pages
    differ; ``size`` adds up the lengths of its texts over all pages.
    """

    __slots__ = ("key", "optional", "repeated", "text", "size", "children")

    def __init__(self, key: str, optional=False, repeated=False, text: int | None = 0, size=0, children=()):
        self.key, self.optional, self.repeated = key, optional, repeated
        self.text, self.size, self.children = text, size, list(children)

    def dump(self) -> list:
        return [self.key, self.optional, self.repeated, self.text, self.size, [c.dump() for c in self.children]]

    @classmethod
    def load(cls, row: list) -> Element:
        return cls(*row[:5], [cls.load(c) for c in row[5]])


def _key(tag: str, attributes: str) -> str:
    """The tag and its names without digits, such as ``div has-sidebar #content``; ids begin with ``#``."""
    names = [("#" if kind.lower() == "id" else "") + "-".join(words).lower()
             for kind, value in _ATTRIBUTE.findall(attributes) for name in value.split()
             if (words := _NAME.findall(name))]
    return " ".join([tag, *dict.fromkeys(names)])


def _means(name: str, wanted: set[str]) -> bool:
    """Whether a whole name, such as ``cookie-notice``, says no more than words of ``wanted`` do."""
    words = set(name.lstrip("#").split("-"))
    return not words.isdisjoint(wanted) and words <= wanted | _PLAIN_WORDS


def _events(html: str) -> Iterator[tuple[str, str]]:
    """``("open", key)``, ``("close", "")``, ``("break", "")`` and ``("text", text)`` in page order.

    Closes what HTML lets authors leave open, so that events are balanced.
    """
    stack: list[str] = []
    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            yield "text", html[at:token.start()]
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if tag in stack:
                while stack.pop() != tag:
                    yield "close", ""
                yield "close", ""
        elif tag in _EMPTY:
            yield "break", ""
        else:
            closed = {"p"} if tag not in _INLINE else set()
            for group in _SIBLINGS:
                closed |= group if tag in group else set()
            while (depth := next((k for k in range(len(stack) - 1, -1, -1)
                                  if stack[k] in closed or stack[k] in _CONTAINERS), -1)) >= 0 \
                    and stack[depth] in closed:
                while len(stack) > depth:
                    stack.pop()
                    yield "close", ""
            stack.append(tag)
            yield "open", _key(tag, token["attrs"])
    if at < len(html):
        yield "text", html[at:]
    for _ in stack:
        yield "close", ""


def page_wrapper(html: str) -> Element:
    """The wrapper that fits one page: its tags, with neighbours of a kind folded."""
    root = Element("")
    stack = [root]
    for kind, value in _events(html):
        if kind == "open":
            if value.split(" ", 1)[0] not in _INLINE:
                stack[-1].children.append(Element(value))
                stack.append(stack[-1].children[-1])
            else:
                stack.append(stack[-1])
        elif kind == "close":
            done = stack.pop()
            if done is not stack[-1]:
                done.children = fold(done.children)
                stack[-1].size += done.size
                stack[-1].text = hash_text(stack[-1].text, done.text)
        elif kind == "text" and not value.isspace():
            stack[-1].size += len(value)
            stack[-1].text = hash_text(stack[-1].text, value)
    root.children = fold(root.children)
    return root


def hash_text(before: int | None, more: str | int | None) -> int | None:
    """A number for a text that grows; a slot stays one."""
    if before is None or more is None:
        return None
    return int.from_bytes(blake2b(f"{before} {more}".encode(errors="replace"), digest_size=6).digest())


def fold(children: list[Element]) -> list[Element]:
    """Neighbours with the same key as one repeated element, then such pairs of neighbours."""
    folded: list[Element] = []
    for child in children:
        if folded and folded[-1].key == child.key:
            folded[-1] = merge(folded[-1], child)
            folded[-1].repeated = True
        elif len(folded) > 2 and folded[-2].key == child.key and folded[-3].key == folded[-1].key:
            # a b a + b: the second pair joins the first
            last = folded.pop()
            folded[-2], folded[-1] = merge(folded[-2], last), merge(folded[-1], child)
            folded[-2].repeated = folded[-1].repeated = True
        else:
            folded.append(child)
    if len(folded) > _MOST_CHILDREN:
        # a repeated group of optional elements fits them in any order
        kinds: dict[str, Element] = {}
        for child in folded:
            kinds[child.key] = merge(kinds[child.key], child) if child.key in kinds else child
            kinds[child.key].optional = kinds[child.key].repeated = True
        folded = list(kinds.values())
    return folded


def merge(a: Element, b: Element) -> Element:
    """The wrapper that fits what either fits; both have the same key."""
    children: list[Element] = []
    keys = [[c.key for c in side.children] for side in (a, b)]
    for kind, i, k, j, m in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            children += map(merge, a.children[i:k], b.children[j:m])
        else:
            for child in a.children[i:k] + b.children[j:m]:
                child.optional = True
                children.append(child)
    return Element(a.key, a.optional or b.optional, a.repeated or b.repeated,
                   a.text if a.text == b.text else None, a.size + b.size, fold(children))


@lru_cache(maxsize=1 << 16)
def _is_aside(key: str, in_article: bool) -> bool:
    tag, *names = key.split(" ")
    if tag in _FRAME or re.fullmatch("h[1-6]", tag):
        return False
    if tag == "article":
        return any(_means(n, _ASIDE_ARTICLES) for n in names)
    if tag not in _BOXES or "section" in names:
        anchors = {n[1:] for n in names if n[0] == "#"}
        if not anchors.isdisjoint(_ASIDE_ARTICLES if in_article else _ASIDE_NAMES):
            return True
        names = [n for n in names if n[0] != "#"]
    return (tag in _ASIDE_TAGS or any(_means(n, _ASIDE_NAMES) for n in names)
            or not in_article and (tag == "header" or any(_means(n, _PAGE_HEADER) for n in names)))


def _may_frame(key: str) -> bool:
    """Whether an element set aside by its key could be the page's frame, such as ``has-sidebar`` or a form."""
    tag, *names = key.split(" ")
    return ((tag == "form" or tag not in _ASIDE_TAGS and tag != "article")
            and _ASIDE_NAMES.isdisjoint(n.lstrip("#").split("-")[0] for n in names))


def _has_prose(part: Element) -> bool:
    return any(re.match("(p|h[1-6])( |$)", c.key) or _has_prose(c) for c in part.children)


def _is_constant(part: Element) -> bool:
    return part.text is not None and not part.optional and not part.repeated


class _Page:
    """A wrapper's elements, and which of them are set aside.

    An element that holds more text than all that is not set aside is the
    page's frame and stays, if its key allows.  Texts that never vary do not count.
    """

    def __init__(self, wrapper: Element):
        self.varies = wrapper.text is None
        self.plain = self.weight(wrapper, lambda key: _is_aside(key, False))
        self.frames: set[tuple[str, ...]] = set()
        self.parts = list(self._walk(wrapper, (), False, False))

    def weight(self, part: Element, without=lambda key: False) -> int:
        """The length of the texts in an element that vary between pages."""
        if self.varies and _is_constant(part):
            return 0
        return part.size - sum(c.size for c in part.children) + sum(
            self.weight(c, without) for c in part.children if not without(c.key))

    def _walk(self, top: Element, path: tuple[str, ...], in_article: bool, aside: bool
              ) -> Iterator[tuple[tuple[str, ...], Element, bool]]:
        """All elements below ``top`` with their paths, and whether they are set aside."""
        for child in top.children:
            own, hidden = (*path, child.key), aside
            if not aside and _is_aside(child.key, in_article):
                inner = self.weight(child, lambda key: _is_aside(key, False) and not _may_frame(key))
                hidden = not (_may_frame(child.key) and inner > self.plain and _has_prose(child))
                if not hidden:
                    self.frames.add(own)
                    self.plain += inner
            yield own, child, hidden
            yield from self._walk(child, own, in_article or child.key.split(" ")[0] in ("article", "main"), hidden)


#: The path of the element that holds the article, and paths never set aside.
Place = tuple[tuple[str, ...], frozenset[tuple[str, ...]]]


def article_place(wrapper: Element) -> Place:
    """Where the article is.

    That is the largest ``article`` element, else the largest ``main`` one, else
    the smallest element with nearly all text and any headline.  One within an
    element set aside counts if it outweighs all text that is not set aside.
    """
    page = _Page(wrapper)
    frames = frozenset(page.frames)
    for wanted in ("article", "main"):
        marked = [p for p in page.parts if wanted in re.split("[ #]+", p[1].key) and p[1].size]
        shown = [p for p in marked if not p[2]] or [
            p for p in marked if not p[1].repeated and page.weight(p[1]) > page.plain]
        if shown:
            return max(shown, key=lambda p: p[1].size)[0], frames
    path, top = (), wrapper
    hidden = {own for own, _, aside in page.parts if aside}
    while kids := [c for c in top.children if c.size and (*path, c.key) not in hidden]:
        largest = max(kids, key=lambda c: c.size)
        if (largest.size < 0.8 * sum(c.size for c in kids) or largest.repeated or not largest.children
                or any(re.match("h[1-3]( |$)", c.key) for c in kids if c is not largest)):
            break
        path, top = (*path, largest.key), largest
    return path, frames


def main_text(html: str, place: Place) -> str:
    """The article's blocks, one a line, of a page that the place fits; else an empty text."""
    path, frames = place
    blocks: list[str] = []
    block: list[str] = []
    keys: list[str] = []  # of the open elements that are not inline
    inline: list[bool] = []
    inside = not path  # the depth of keys at which the article and a part set aside began
    began, aside = 0, None

    def end_block() -> None:
        if words := " ".join("".join(block).split()):
            blocks.append(words)
        block.clear()

    for kind, value in _events(html):
        if kind == "open":
            inline.append(value.split(" ", 1)[0] in _INLINE and (
                bool(keys and _PROSE.match(keys[-1])) or not _is_aside(value, True)))
            if inline[-1]:
                continue
            end_block()
            keys.append(value)
            if not inside and tuple(keys) == path:
                inside, began = True, len(keys)
            elif inside and aside is None and _is_aside(value, bool(path)) and tuple(keys) not in frames:
                aside = len(keys)
        elif kind == "close":
            if inline.pop():
                continue
            end_block()
            if aside == len(keys):
                aside = None
            if path and inside and began == len(keys):
                inside = False
            keys.pop()
        elif inside and aside is None:
            block.append(" " if kind == "break" else unescape(value))
    end_block()
    return "\n".join(blocks)


@lru_cache(maxsize=4096)
def _place(wrapper: str) -> Place:
    return article_place(Element.load(json.loads(wrapper)))


def _extract(html: str | None, wrapper: str | None) -> str:
    if not html:
        return ""
    text = main_text(html, _place(wrapper)) if wrapper else ""
    return text or main_text(html, article_place(page_wrapper(html)))


def host_wrappers(pages: DataFrame, salts: int = 32) -> DataFrame:
    """``host, wrapper``: the wrapper of each host over all its pages.

    Partial wrappers of a host are merged in ``salts`` groups before the last
    merge, so that a host with a large share of all pages does not burden one task.
    """
    schema = "host string, salt int, wrapper string"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            found: dict[str, Element] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if html := html.as_py():
                    page = page_wrapper(html)
                    found[host] = merge(found[host], page) if host in found else page
            salt = (TaskContext.get().partitionId() + number) % salts
            yield pa.RecordBatch.from_pylist(
                [{"host": host, "salt": salt, "wrapper": json.dumps(w.dump())} for host, w in found.items()],
                pa.schema([("host", pa.string()), ("salt", pa.int32()), ("wrapper", pa.string())]))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(merge, (Element.load(json.loads(w)) for w in sorted(group["wrapper"])))
        return group.head(1).assign(wrapper=json.dumps(merged.dump()))

    partial = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(align, schema)
    return (partial.groupBy("host", "salt").applyInPandas(join, schema)
            .groupBy("host").applyInPandas(join, schema).select("host", "wrapper"))


def extract_main_text(pages: DataFrame, text: str = "text") -> DataFrame:
    """``pages`` with the main text of each ``html`` in a column ``text`` (replaced if it exists).

    Blocks are joined by line feeds, white space in a block is a single space, and
    character references are decoded.  A page that its host's wrapper does not fit
    is read by a wrapper of its own.  Null or empty pages, and pages without an
    article, have an empty text; pages with a null url form a host together.  Repeated
    rows have the same text.
    """
    # written first, so that Spark knows their size and need not shuffle the pages if they are few
    wrappers = materialize(host_wrappers(pages), "wrappers").select(
        F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array([_extract(page.as_py(), known) for page, known in
                         zip(html, wrapper.to_pylist(), strict=True)], pa.string())

    return (pages.join(wrappers, host_of(F.col("url")) == F.col("_host"), "left")
            .withColumn(text, extract("html", "_wrapper")).drop("_host", "_wrapper"))
