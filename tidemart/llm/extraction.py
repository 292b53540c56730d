"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score by where they
stand, tags by their name; the weights are log odds learned from pages whose
markup names its main part. A linear scan finds the contiguous region with the
highest sum, which is the article; parts inside it that are marked as menus,
notices, forms or comments are left out and do not part it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>?"""
                   r"""|<(/?)([A-Za-z][\w:-]*)([^>"']*+(?:"[^"]*"[^>"']*+|'[^']*'[^>"']*+)*+)>|<(/?)([A-Za-z][\w:-]*)([^>]*)(?:>|\Z)""", re.S)
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
MAIN = {"article", "main"}
ASIDE = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "select", "head"}
# Names in class, id or role attributes that mark such a part in other elements.
NAMED = re.compile(r"""(?:\b(?:class|id|role)\s*=\s*)(?:"[^"]*?|'[^']*?|)(?<![A-Za-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?"""
                   r"""|footer|header|menu|modal|nav|navigation|navbar|newsletter|notices?|popup|promo|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe)(?![A-Za-z])""", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Start tags that end an open element whose end tag may be omitted: the elements they end, and those within which they leave outer ones open.
ENDS = {name: ({"p", "head"}, {"button", *MAIN}) for name in (
    "address", "article", "aside", "blockquote", "body", "center", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul")}
ENDS |= {"li": ({"li", "p"}, {"ul", "ol", "menu", *MAIN}), "option": ({"option"}, {"select", *MAIN}), "optgroup": ({"option", "optgroup"}, {"select", *MAIN})}
ENDS |= dict.fromkeys(("dt", "dd"), ({"dt", "dd", "p"}, {"dl", *MAIN}))
ENDS |= dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"table", *MAIN})) | {"tr": ({"td", "th", "tr", "caption"}, {"table", *MAIN})}
ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), ({"td", "th", "tr", "caption", "thead", "tbody", "tfoot"}, {"table", *MAIN}))
LABELLED_PAGES = 2000


def _marked(tags: list[tuple[str, bool, str]], ends: list[int], text: list[int]) -> set[int]:
    """The tags that open a marked part. What holds the page's main article, or is it, is none.

    The main article is the largest outside marked parts. If there is none, or
    hardly any text in it, it is the largest of all, provided that it has more text than
    all that stands outside marked parts.
    """
    found = [i for i, (name, _, rest) in enumerate(tags)
             if ends[i] and name not in {"main", "body", "html"} and (name in ASIDE or rest and NAMED.search(rest))]
    size = {i: text[ends[i]] - text[i] for i, (name, closing, _) in enumerate(tags) if name in MAIN and not closing}
    # Outermost marked parts, in order.
    outer: list[int] = []
    for i in found:
        if not outer or i >= ends[outer[-1]]:
            outer.append(i)
    plain = text[-1] - sum(text[ends[i]] - text[i] for i in outer)
    clear = max((n for i, n in size.items() if not (k := bisect(outer, i)) or i >= ends[outer[k - 1]]), default=0)
    largest = max(size, key=size.get, default=None)
    if largest is not None and clear * 8 < size[largest] and size[largest] > plain - clear:
        return {i for i in found if not i <= largest < ends[i]}
    return set(found)


def parts(tags: list[tuple[str, bool, str]], text: list[int]) -> list[int]:
    """For each of the ``tags`` (name, closing, attributes), the index of the tag that
    ends the marked part it opens; 0 where it opens none. ``text`` has the characters of
    text before each tag, and at last those of the page.

    Elements end as in HTML, also where their end tag is omitted. A part that has
    no end tag of its own ends at an opening article or main part at the latest.
    """
    ends, own = [0] * len(tags), [False] * len(tags)
    # Open elements, and their places in that list by name; "" stands for those ended out of order.
    stack: list[tuple[str, int]] = []
    places: defaultdict[str, list[int]] = defaultdict(list)
    blocks: list[int] = []

    def last(names: Iterable[str]) -> int:
        return max((places[n][-1] for n in names if places[n]), default=-1)

    def end(place: int, at: int) -> None:
        while len(stack) > place:
            name, start = stack.pop()
            places[name].pop()
            ends[start] = ends[start] or at
        while blocks and blocks[-1] >= place:
            blocks.pop()

    for i, (name, closing, rest) in enumerate(tags):
        if not closing:
            if name in ENDS:
                names, within = ENDS[name]
                inner = last(within)
                open_ = [places[n][-1] for n in names if places[n] and places[n][-1] > inner]
                if open_:
                    end(min(open_), i)
            if name not in VOID and not rest.endswith("/"):
                places[name].append(len(stack))
                if name not in INLINE:
                    blocks.append(len(stack))
                stack.append((name, i))
        elif places[name]:
            place = places[name][-1]
            start = stack[place][1]
            if name in INLINE and blocks and blocks[-1] > place:
                # The blocks inside stay open.
                places[name].pop()
                places[""].append(place)
                stack[place] = "", start
                ends[start], own[start] = i, True
            elif name in MAIN or name in {"body", "html"} or place > last(MAIN):
                own[start] = True
                end(place, i)
    end(0, len(tags))
    marked = _marked(tags, ends, text)
    mains = [i for i, (name, closing, _) in enumerate(tags) if name in MAIN and not closing and i not in marked]
    for i in range(len(tags)):
        if i not in marked:
            ends[i] = 0
        elif not own[i] and (k := bisect(mains, i)) < len(mains):
            ends[i] = min(ends[i], mains[k])
    return ends


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page in order: (kind, name or text, place). Kind is ``tag`` or ``text``;
    place is ``inset`` (a marked part inside the main part), ``aside`` (one elsewhere),
    ``main``, ``link`` or ``plain``, the first that applies."""
    page = RAW.sub(lambda m: " " if m[1] else "", page)
    found = list(TOKEN.finditer(page))
    tags = [((m[2] or m[5]).lower(), bool(m[1] or m[4]), m[3] or m[6] or "") for m in found if m[2] or m[5]]
    before, end = [0], 0
    for match in found:
        before[-1] += match.start() - end
        end = match.end()
        if match[2] or match[5]:
            before.append(before[-1])
    before[-1] += len(page) - end
    ends = parts(tags, before)
    # End tags of articles that are marked parts themselves.
    closed = {ends[k] for k, (name, _, _) in enumerate(tags) if ends[k] and name in MAIN}
    main = link = until = end = 0
    i = -1

    def place() -> str:
        if i < until:
            return "inset" if main else "aside"
        return "main" if main else "link" if link else "plain"

    for match in found:
        if match.start() > end:
            yield "text", page[end:match.start()], place()
        end = match.end()
        if not (match[2] or match[5]):
            continue
        i += 1
        name, closing, _ = tags[i]
        until = max(until, ends[i])
        if i >= until:
            if name in MAIN and i not in closed:
                main = max(0, main - 1) if closing else main + 1
            elif name == "a":
                link = 0 if closing else 1
        here = place()
        yield "tag", name, "plain" if here == "link" else here
    if end < len(page):
        yield "text", page[end:], place()


def fit(pages: DataFrame, column: str = "html", labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Weights of words by place and of tags by name, from about ``labelled_pages``
    pages that have an ``article`` or ``main`` element, chosen by a hash of the page.

    Words score at least 0.1 outside marked parts and tags at most 0. Without
    labelled pages the start weights hold.
    """
    labelled = pages.where(F.lower(column).rlike("<(article|main)[ >]")).select(F.col(column).alias("html"))
    share = min(1.0, labelled_pages / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("html"), F.lit(10 ** 6)) < share * 10 ** 6)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                for kind, value, place in tokens(page):
                    found[value if kind == "tag" else "#" + place, place == "main"] += 1 if kind == "tag" else len(value.split())
        yield pd.DataFrame([(k, m, n) for (k, m), n in found.items()], columns=["name", "main", "n"])

    counts = chosen.mapInPandas(count, "name string, main boolean, n long").groupBy("name").agg(
        F.sum(F.when(F.col("main"), F.col("n")).otherwise(0)).alias("inside"), F.sum(F.when(~F.col("main"), F.col("n")).otherwise(0)).alias("outside")).collect()
    weights = {"#main": 1.0, "#plain": 1.0, "#link": 0.1, "#aside": -1.0, "#inset": 0.0}
    for row in counts:
        odds = float(np.log((row["inside"] + 1) / (row["outside"] + 1)))
        if row["name"] == "#main":
            weights["#main"] = max(1.0, odds)
        elif row["name"] == "#aside":
            weights["#aside"] = min(-1.0, odds)
        elif not row["name"].startswith("#"):
            weights[row["name"]] = min(0.0, odds)
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """The best region's blocks, joined by empty lines."""
    sequence = list(tokens(page))
    if any(place == "main" and kind == "text" and value.strip() for kind, value, place in sequence):
        # The page names its main part: words elsewhere count against a region.
        outside = {"plain": -weights["#main"], "link": -weights["#main"]}
    else:
        outside = {}
    best = total = 0.0
    start = 0
    region = (0, 0)
    for i, (kind, value, place) in enumerate(sequence):
        if kind == "tag":
            total += weights.get(value, -1.0) if place not in ("main", "inset") else 0.0
        else:
            total += len(value.split()) * outside.get(place, weights["#" + place])
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    blocks, block = [], []
    for kind, value, place in sequence[region[0]:region[1]]:
        if kind == "text" and place not in ("aside", "inset") and place not in outside:
            block.append(value)
        elif kind == "tag" and value == "br":
            block.append(" ")
        elif kind == "tag" and value not in INLINE:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    return "\n\n".join(b for b in (" ".join(html.unescape(b).split()) for b in blocks) if b)


def extract(pages: DataFrame, weights: dict[str, float], column: str = "html") -> DataFrame:
    """``pages`` with ``column`` replaced by ``text`` and ``n_chars``, its length in code points.

    A null or empty page, or one without words, has an empty text. Pages are
    read whole. Columns named ``text`` and ``n_chars`` are replaced.
    """
    def work(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_of_batch in series:
            yield pages_of_batch.fillna("").map(lambda page: main_text(page, weights))

    kept = [c for c in pages.columns if c not in (column, "text", "n_chars")]
    return pages.select(*kept, F.pandas_udf(work, "string")(F.col(column)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
