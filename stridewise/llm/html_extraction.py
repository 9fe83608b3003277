"""The main text of web pages, found by agreement among the pages of a host.

Pages of one host share a layout. Every page scores its containers and names the
one that holds its text; the generalised tag-class path of that container is the
page's vote. The paths with the most votes on a host then say where the text of
each of its pages stands, also where a page alone would mislead: a short article
beside a long notice, for instance. A page that has none of its host's paths uses
its own best container.

Left out are menus, site headers, footers, sidebars, notices, adverts, forms,
scripts, styles and reader comments, told by element or by class, id and role.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.llm.common import checkpointed, join_groups

# Raw elements go whole, up to their end tag or the end of the page
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var".split())
CONTAINERS = frozenset("html body div article section main td center".split())
TEXT_HOLDERS = frozenset(("article", "main"))
LEFT_OUT = frozenset("head nav footer aside form button dialog menu object canvas audio video".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget complementary contentinfo".split())
# An element's end tag may be missing: these starts end it, unless one of the stated elements lies between
ENDED_BY = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
            "td": ("td th", "table"), "th": ("td th", "table"), "option": ("option", "select")}
ENDED_BY = {tag: (frozenset(ends.split()), frozenset(within.split())) for tag, (ends, within) in ENDED_BY.items()}

DEEPEST = 256  # elements nested deeper count as part of their ancestor
LONGEST_LABEL = 80
HOLDER_WEIGHT = 4
MOST_OF_PAGE = 2 / 3
PATHS_PER_HOST = 8


class Page:
    """The containers and text blocks of one page.

    ``parent``, ``label``, ``tag`` and ``skipped`` describe the containers in page
    order; ``blocks`` has (container, text, share of it outside links).
    """

    def __init__(self, html: str) -> None:
        self.parent, self.label, self.tag, self.skipped = [-1], [""], [""], [False]
        self.suspect: list[bool] = [False]
        self.blocks: list[tuple[int, str, float]] = []
        self._read(html)
        self._settle()

    def _read(self, html: str) -> None:
        open_tags: list[tuple[str, int]] = []  # with the container that holds what follows
        counts, unopened = Counter(), Counter()
        pieces: list[str] = []
        plain = linked = 0
        at = 0
        here = 0

        def flush() -> None:
            nonlocal plain, linked
            if pieces:
                text = " ".join(unescape("".join(pieces)).split())
                if text:
                    self.blocks.append((here, text, plain / max(plain + linked, 1)))
                pieces.clear()
                plain = linked = 0

        def close_from(depth: int) -> None:
            nonlocal here
            for tag, _ in open_tags[depth:]:
                counts[tag] -= 1
            if any(tag not in INLINE for tag, _ in open_tags[depth:]):
                flush()
            del open_tags[depth:]
            here = open_tags[-1][1] if open_tags else 0

        def last(tags: frozenset | tuple, within: frozenset = frozenset()) -> int | None:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] in tags:
                    return depth
                if open_tags[depth][0] in within:
                    return None
            return None

        def add_text(text: str) -> None:
            nonlocal plain, linked
            if text:
                pieces.append(text)
                if counts["a"] > 0:
                    linked += len(text)
                else:
                    plain += len(text)

        for token in TOKEN.finditer(html, 0, html.rfind(">") + 1):
            add_text(html[at:token.start()])
            at = token.end()
            tag = token["tag"]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in VOID:
                if tag in ("br", "hr"):
                    pieces.append(" ")
                continue
            if token["end"]:
                if unopened[tag] > 0:
                    unopened[tag] -= 1
                elif counts[tag] > 0:
                    close_from(last((tag,)))
                elif tag not in INLINE:
                    flush()
                continue
            if tag not in INLINE:
                flush()
                if counts["p"] > 0:
                    close_from(last(("p",)))
            ends, within = ENDED_BY.get(tag, ((), ()))
            if ends and (depth := last(ends, within)) is not None:
                close_from(depth)
            if len(open_tags) >= DEEPEST:
                unopened[tag] += 1
                continue
            if tag not in INLINE:
                here = self._open(tag, token["attributes"] or "", here)
            counts[tag] += 1
            open_tags.append((tag, here))
        add_text(html[at:])
        flush()

    def _open(self, tag: str, attributes: str, parent: int) -> int:
        classes, names = "", set()
        for kind, *values in NAMES.findall(attributes) if attributes else ():
            value = "".join(values)
            classes = classes or (value if kind.lower() == "class" else "")
            names.update(part.lower() for part in NAME_PART.findall(value))
        label = ".".join([tag, *sorted({re.sub(r"\d+", "0", name) for name in classes.split()})])
        if len(label) > LONGEST_LABEL:
            label = f"{tag}.{xxhash.xxh64_hexdigest(label)}"
        self.parent.append(parent)
        self.tag.append(tag)
        self.label.append(label.replace(">", ""))
        self.suspect.append(not LEFT_OUT_NAMES.isdisjoint(names))
        self.skipped.append(tag in LEFT_OUT)
        return len(self.parent) - 1

    def _settle(self) -> None:
        """Names such as "with-sidebar" don't rule out a container that holds the article itself."""
        holds, inside = [False] * len(self.parent), [False] * len(self.parent)
        for k in range(len(self.parent) - 1, 0, -1):
            holds[k] |= self.tag[k] in TEXT_HOLDERS and not self.suspect[k]
            holds[self.parent[k]] |= holds[k]
        for k in range(1, len(self.parent)):
            up = self.parent[k]
            inside[k] = inside[up] or self.tag[k] in TEXT_HOLDERS
            ruled_out = self.suspect[k] and not holds[k] and self.tag[k] not in ("html", "body")
            self.skipped[k] = self.skipped[k] or self.skipped[up] or ruled_out \
                or (self.tag[k] == "header" and not inside[k])
        self.inside = inside

    def best_container(self) -> int:
        """The innermost container with most of the page's text; links don't count, articles count more."""
        weight = [0.0] * len(self.parent)
        for k, text, outside_links in self.blocks:
            if not self.skipped[k]:
                weight[k] += len(text) * outside_links * (HOLDER_WEIGHT if self.inside[k] else 1)
        for k in range(len(self.parent) - 1, 0, -1):
            weight[self.parent[k]] += weight[k]
        if not weight[0]:
            return 0
        return max(k for k in range(len(self.parent)) if weight[k] >= MOST_OF_PAGE * weight[0]
                   and (k == 0 or self.tag[k] in CONTAINERS))

    def path(self, container: int) -> str:
        labels = []
        while container > 0:
            labels.append(self.label[container])
            container = self.parent[container]
        return ">".join(reversed(labels))

    def path_keys(self) -> list[int]:
        keys = [0]
        for up, label in zip(self.parent[1:], self.label[1:]):
            keys.append(xxhash.xxh64_intdigest(label, keys[up]))
        return keys

    def text_under(self, containers: set[int]) -> str:
        chosen = [False] * len(self.parent)
        for k in range(len(self.parent)):
            chosen[k] = k in containers or (k > 0 and chosen[self.parent[k]])
        return "\n".join(text for k, text, _ in self.blocks if chosen[k] and not self.skipped[k])


def path_key(path: str) -> int:
    """The number by which pages recognise a path."""
    key = 0
    for label in path.split(">") if path else ():
        key = xxhash.xxh64_intdigest(label, key)
    return key


def vote(html: str | None) -> str | None:
    """Path of the container that holds the page's text; None for a page without text."""
    page = Page(html or "")
    return page.path(page.best_container()) if page.blocks else None


def extract(html: str | None, paths: list[str] | None = None) -> str:
    """Main text of a page: what stands under the first of ``paths`` that the page has.

    Blocks stand in page order, one a line. Without any of the paths the page's own
    best container is taken. The result is empty for NULL and for pages without text.
    """
    page = Page(html or "")
    keys = page.path_keys()
    for key in map(path_key, () if paths is None else paths):
        if key in keys:
            return page.text_under({k for k, own in enumerate(keys) if own == key})
    return page.text_under({page.best_container()})


def host(url: Column) -> Column:
    """Host of an address in small letters, without "www." and port; empty if there is none."""
    name = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1)
    return F.coalesce(name, F.lit(""))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per ``_host``: its most voted ``_paths``, best first, and ``group_size``, its number of votes.

    Votes are counted per host and path before they are ranked, so a host with many
    pages takes no more room than any other.
    """
    @F.pandas_udf("string")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pages_html.map(vote)

    counted = (pages.select(host(F.col(url_col)).alias("_host"), votes(F.coalesce(html_col, F.lit(""))).alias("path"))
                    .where(F.col("path").isNotNull()).groupBy("_host", "path").agg(F.count("*").alias("votes")))
    ranking = Window.partitionBy("_host").orderBy(F.desc("votes"), "path")
    best = counted.withColumn("_place", F.row_number().over(ranking)).where(F.col("_place") <= PATHS_PER_HOST)
    return best.groupBy("_host").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_place", "path"))), lambda p: p["path"]).alias("_paths"),
        F.sum("votes").alias("group_size"))


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", output: str = "text") -> DataFrame:
    """Append the main text of each page as ``output`` (a column of that name is replaced).

    A NULL or empty page has an empty text. Pages without a host vote together.
    """
    paths = checkpointed(host_paths(pages, url_col, html_col))

    @F.pandas_udf("string")
    def main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pages_html, host_path in batches:
            yield pd.Series([extract(h, p) for h, p in zip(pages_html, host_path)], dtype=object)

    joined = join_groups(pages.withColumn("_host", host(F.col(url_col))), paths, "_host", F.col(url_col))
    return joined.withColumn(output, main_text(F.coalesce(html_col, F.lit("")), "_paths")).drop("_host", "_paths")
