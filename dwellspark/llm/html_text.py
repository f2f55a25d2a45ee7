"""Main text of web pages, without what their site repeats on many pages.

Every element's subtree is hashed and the hashes are counted per host. A subtree found on many pages
of a host is part of the site's template and is deleted, whatever it is called. Markup that says
what it is (menus, footers, scripts, adverts, comments, ...) is left out on every page, also on hosts
with a single page. If a page declares its article, only the article counts.

Copies of an article must not lose their text. So nothing that holds a declared article is deleted, and
inside one, single paragraphs, headings and the like stay however often they occur. Boxes there (div,
section, ul, table, ...) are counted by the different surroundings they are found in instead of by page,
and only where they are the smaller part: a notice stands among other text on every page, a part of a
copied article always among the same. Defined results: null or empty html gives an empty text; broken
markup is read as far as it goes; repeated rows are extracted each; pages without a host share one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import dealt_anew, stage_cut

MIN_PAGES = 5            # pages of a host that must share a subtree
MIN_SHARE = 0.02         # and their least share of the host's pages
BROADCAST_KEYS = 100_000  # template hashes sent to every task; more are joined by host

HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
CONTENT = {"blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "td",
           "th"}
KEPT = CONTENT | {"tbody", "tfoot", "thead", "tr"}    # never deleted alone from a declared article
NOT_TEXT = {"aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "iframe", "menu",
            "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
# Words in class, id or role that tell the same.
NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
         "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu",
         "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "respond",
         "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# Words that, before one of these in a name, say that it tells of something else: has-sidebar, category-social.
OTHER = {"archive", "cat", "category", "has", "hide", "is", "no", "non", "not", "page", "post", "tag", "topic", "with", "without"}
# Elements that end an open one of their kind, and what they must stay within.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
            "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}


def telling(names: str) -> bool:
    """Whether one of the names in a class, id or role attribute tells that an element is not main text."""
    for name in names.lower().replace("_", "-").split():
        words = name.split("-")
        if not NAMES.isdisjoint(words) and (len(words) == 1 or OTHER.isdisjoint(words)):
            return True
    return False


class Element:
    __slots__ = ("tag", "skip", "hidden", "article", "declares", "start", "parts", "size", "boxes")

    def __init__(self, tag: str, skip: bool, article: bool, declares: bool, start: int, hidden: bool = False):
        self.tag, self.skip, self.article, self.start = tag, skip, article, start
        self.hidden = hidden             # skipped for what it is, not for its name
        self.parts: list[str] = []       # text and hashes of what the element holds
        self.declares = declares         # whether it is or holds a declared article
        self.size = 0                    # characters of text in it
        self.boxes: list[tuple[int, int]] = []    # hash and size of the boxes right inside, in an article


class Page(HTMLParser):
    """Reads a page into `pieces` of text, None between blocks; collects or deletes hashed subtrees.

    `found` has the hash of what surrounds each subtree collected, 0 outside of declared articles.
    """

    def __init__(self, template: set[int] | None = None):
        super().__init__(convert_charrefs=True)
        self.template, self.found = template, {}
        self.pieces: list[str | None] = []
        self.inside: list[bool] = []     # whether a piece is in a declared article
        self.open = [Element("", False, False, False, 0)]
        self.tags: Counter = Counter()   # open elements by tag

    def _put(self, piece: str | None) -> None:
        self.pieces.append(piece)
        self.inside.append(self.open[-1].article)

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.tags[element.tag] -= 1
            parent = self.open[-1]
            if element.skip:
                parent.declares |= element.declares
                continue
            if element.tag not in INLINE:
                self._put(None)
            if not element.parts:
                continue
            key = xxhash.xxh64_intdigest("\0".join([element.tag, *element.parts])) >> 1
            parent.parts.append(str(key))
            parent.size += element.size
            parent.declares |= element.declares
            if element.tag in INLINE:
                parent.boxes += element.boxes
                continue
            for box, size in element.boxes:
                if 2 * size <= element.size:
                    self.found[box] = min(key, self.found.get(box, key))
            if element.tag in ("html", "body") or element.declares or element.article and element.tag in KEPT:
                continue
            if self.template is None:
                if element.article:
                    parent.boxes.append((key, element.size))
                else:
                    self.found[key] = 0
            elif key in self.template:
                for i in range(element.start, len(self.pieces)):
                    self.pieces[i] = self.pieces[i] and ""

    def _depth_of(self, tags: set[str], within: set[str] = frozenset()) -> int:
        """Place of the innermost open element with one of these tags, 0 if there is none."""
        if not any(self.tags[tag] for tag in tags):
            return 0
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in within:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD and (depth := self._depth_of({"head"})):
            self._close(depth)
        if tag in SIBLINGS and (depth := self._depth_of({"td", "th"} if tag in ("td", "th") else
                                                        {"dt", "dd"} if tag in ("dt", "dd") else {tag}, SIBLINGS[tag])):
            self._close(depth)
        elif tag not in INLINE and tag not in HEAD and (depth := self._depth_of({"p"}, {"button", "table", "object"})):
            self._close(depth)
        parent = self.open[-1]
        if tag in VOID:
            if not parent.skip:
                self._put(" " if tag in INLINE else None)
            return
        given = dict(attrs)
        article = tag in ("article", "main") or given.get("role") in ("article", "main")
        # An article's own name counts if it says nothing else; in an article, ids are places to link to.
        names = " ".join(given.get(k) or "" for k in (("class", "role") if parent.article else ("class", "id", "role")))
        named = not NAMES.isdisjoint(names.lower().split()) if article else telling(names)
        hidden = parent.hidden or tag in NOT_TEXT or "hidden" in given or tag == "header" and not parent.article
        # What a box is called does not hide the page's main part inside it.
        main = tag == "main" or given.get("role") == "main"
        skip = hidden or not main and (parent.skip or named and tag not in ("html", "body"))
        if not skip and tag not in INLINE:
            self._put(None)
        self.open.append(Element(tag, skip, parent.article or article and not skip, article and not skip,
                                 len(self.pieces), hidden))
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth_of({tag}):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skip:
            self._put(data)
            if words := " ".join(data.split()):
                self.open[-1].parts.append(words)
                self.open[-1].size += len(words)

    def read(self, html: str | None) -> Page:
        self.feed(html or "")
        self.close()
        self._close(1)
        return self

    def text(self) -> str:
        """Blocks of text joined by empty lines, of the declared article if there is one."""
        declared = any(inside and piece and not piece.isspace()
                       for piece, inside in zip(self.pieces, self.inside, strict=True))
        blocks: list[list[str]] = [[]]
        for piece, inside in zip(self.pieces, self.inside, strict=True):
            if piece is None:
                blocks.append([])
            elif inside or not declared:
                blocks[-1].append(piece)
        return "\n\n".join(block for parts in blocks if (block := " ".join("".join(parts).split())))


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: Counter = Counter()
        for host, html in zip(batch["host"], batch["html"], strict=True):
            seen[host, None, 0] += 1
            seen.update((host, *found) for found in Page().read(html).found.items())
        yield pd.DataFrame({"host": [h for h, _, _ in seen], "key": pd.array([k for _, k, _ in seen], "Int64"),
                            "around": [a for _, _, a in seen], "pages": list(seen.values())})


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def site_templates(pages: DataFrame) -> DataFrame:
    """host and the hashes (keys) of the subtrees that many of its pages share.

    A host has few of them: each takes at least `MIN_SHARE` of its pages.
    """
    counts = pages.select(host_of("url").alias("host"), "html") \
        .mapInPandas(_subtrees, "host string, key long, around long, pages long") \
        .groupBy("host", "key", "around").agg(F.sum("pages").alias("pages")) \
        .groupBy("host", "key").agg(F.sum(F.when(F.col("around") == 0, F.col("pages")).otherwise(1)).alias("pages")) \
        .where(f"key is null or pages >= {MIN_PAGES}")
    counts = stage_cut(counts)
    sizes = counts.where("key is null").select("host", F.col("pages").alias("all"))
    return counts.where("key is not null").join(dealt_anew(sizes), "host") \
        .where(F.col("pages") >= MIN_SHARE * F.col("all")).groupBy("host").agg(F.collect_list("key").alias("keys"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""

    @F.pandas_udf("string")
    def main_text(html: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series([Page(set() if k is None else set(k.tolist())).read(h).text()
                          for h, k in zip(html, keys, strict=True)], dtype=object)

    templates = stage_cut(site_templates(pages))
    known = templates.agg(F.sum(F.size("keys"))).first()[0] or 0
    templates = F.broadcast(templates) if known <= BROADCAST_KEYS else dealt_anew(templates)
    return pages.select("page_id", "url", "html", host_of("url").alias("host")).join(templates, "host", "left") \
        .select("page_id", "url", main_text("html", "keys").alias("text")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
