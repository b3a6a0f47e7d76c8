"""Main text of web pages, by wrappers inferred for each host.

A page is a stream of text blocks, each named by the elements around it. Repeated blocks and
groups of blocks become one repeated item. The streams of a host are aligned one after the
other: what only some of them have becomes optional, and text that differs becomes a slot. The
result is a union-free regular expression of the host's pages, its wrapper.

Every page is aligned with its host's wrapper. A block that says the same at the same place on all
pages, or is part of a list of links, is the host's own; slots and repeated groups hold the
article. Within an article element, shared text such as a common heading is the article's, unless it
is set apart by a class or id of its own. Elements and class words only tell which of them: those of surroundings are left out,
unless they hold nearly all the text that changes, and an article element is preferred where it
holds most of the rest.

Wrappers are aligned in rounds of small groups, so a host with very many pages is spread over many
tasks, and no group grows with the number of pages.

Null pages count as empty; a page without a host is its own wrapper.
"""

from __future__ import annotations

import html as entities
import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle "
                   "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template title textarea svg iframe object select button annotation".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Elements that hold what surrounds an article. A header does too, unless it is the article's own.
AROUND = frozenset("nav footer aside menu dialog".split())
#: The same for a form and for words of a class, id or role, which may also hold the whole page.
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted related replies reply search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
ARTICLE = frozenset({"article", "main"})
#: The part of a host's changing text that makes an element the frame of its pages.
FRAME_SHARE = 0.9
#: Pages that must agree before a text counts as the host's own.
LEAST_PAGES = 3
LONGEST_GROUP = 4
#: Keys over which the pages of each host are spread when they meet its wrapper.
SPREAD = 64
#: Wrappers of one host that are aligned in one group, on average.
GROUP_SIZE = 64


def _names(attributes: str) -> str:
    found = " ".join("".join(m) for m in NAMES.findall(attributes))
    return " ".join(re.sub(r"[0-9]+", "", found).split())


@lru_cache(maxsize=10_000)
def _place(path: tuple[str, ...], frames: frozenset[tuple[str, ...]]) -> int:
    """What the elements around a block say of it: 1 in an article, -1 in its surroundings, else 0."""
    place = 0
    for depth, element in enumerate(path, 1):
        tag, _, names = element.partition(".")
        parts = {part.lower() for part in NAME_PART.findall(names)}
        header = (tag == "header" or "header" in parts) and not place
        named = tag == "form" or tag not in ("html", "body") and parts & AROUND_NAMES
        if tag in AROUND or (header or named) and path[:depth] not in frames:
            return -1
        if tag in ARTICLE:
            place = 1
    return place


def find_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page: the elements around each, its text, and how much of it is links."""
    blocks, stack, text, at, link_from, linked = [], [], [], 0, None, 0

    def end_block() -> None:
        nonlocal linked, link_from
        whole = " ".join(entities.unescape("".join(text)).split())
        if link_from is not None:
            linked += sum(map(len, text[link_from:]))
            link_from = 0
        if whole:
            blocks.append((tuple(stack), whole, min(linked, len(whole))))
        text.clear()
        linked = 0

    while match := TOKEN.search(page, at):
        text.append(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if tag in HIDDEN and not closing:
            closed = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = closed.end() if closed else len(page)
        elif tag == "br":
            text.append(" ")
        elif tag == "a":
            if link_from is not None:
                linked += sum(map(len, text[link_from:]))
            link_from = None if closing else len(text)
        elif tag and tag not in INLINE:
            end_block()
            if closing:
                depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].partition(".")[0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag not in VOID:
                if tag in SIBLINGS and stack and stack[-1].partition(".")[0] == tag:
                    stack.pop()
                stack.append(f"{tag}.{_names(attributes)}" if attributes else tag)
    text.append(page[at:])
    end_block()
    return blocks


def _stream(blocks: list[tuple[tuple[str, ...], str, int]]) -> list[dict]:
    """A page as a wrapper: items of block names, with runs of equal items made one repeated item.

    ``fixed`` has the digests and sizes of the texts that all pages have in the item.
    """
    items = [{"names": ["\t".join(path)], "fixed": {xxhash.xxh64_hexdigest(text): len(text)}, "size": len(text),
              "links": links, "blocks": 1, "repeated": False, "optional": False} for path, text, links in blocks]
    for width in range(1, LONGEST_GROUP + 1):
        out: list[dict] = []
        names: list[list[str]] = []
        k = 0
        while k < len(items):
            group = items[k:k + width]
            key = [i["names"] for i in group]
            after = k + width
            while [i["names"] for i in items[after:after + width]] == key:
                after += width
            if after > k + width:
                run = items[k:after]
                out.append({"names": sum(key, []), "fixed": {d: n for i in run for d, n in i["fixed"].items()},
                            **{k: sum(i[k] for i in run) for k in ("size", "links", "blocks")},
                            "repeated": True, "optional": False})
                k = after
            else:
                out.append(items[k])
                k += 1
        items = out
    return items


def _keys(items: list[dict]) -> list[str]:
    return ["\n".join(i["names"]) for i in items]


def _aligned(wrapper: list[dict], other: list[dict]) -> list[dict]:
    """One wrapper for the pages of both: mismatches become optional items, differing texts become slots."""
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, _keys(wrapper), _keys(other), autojunk=False).get_opcodes():
        if kind == "equal":
            out += [{"names": x["names"], "fixed": {d: n for d, n in x["fixed"].items() if d in y["fixed"]},
                     **{k: x[k] + y[k] for k in ("size", "links", "blocks")},
                     "repeated": x["repeated"] or y["repeated"], "optional": x["optional"] or y["optional"]}
                    for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            out += [item | {"optional": True} for item in (*wrapper[a:b], *other[c:d])]
    return out


def _align_group(group: pd.DataFrame) -> pd.DataFrame:
    """Aligns the wrappers of one group, most frequent structures first."""
    wrappers = sorted(zip(-group["pages"], group["wrapper"], strict=True))
    whole = json.loads(wrappers[0][1])
    for _, wrapper in wrappers[1:]:
        whole = _aligned(whole, json.loads(wrapper))
    return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": json.dumps(whole), "pages": group["pages"].sum()})


def _page_streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Streams of each batch, with those of one host and structure made one."""
    for batch in batches:
        found: dict[tuple[str, str], tuple[list[dict], int]] = {}
        for host, page in zip(batch["host"], batch["html"], strict=True):
            stream = _stream(find_blocks(page or ""))
            key = (host, json.dumps([i["names"] for i in stream]))
            whole, pages = found.get(key, (stream, 0))
            found[key] = (_aligned(whole, stream) if pages else stream, pages + 1)
        yield pd.DataFrame([(host, json.dumps(stream), pages) for (host, _), (stream, pages) in found.items()],
                           columns=["host", "wrapper", "pages"])


def _most_of_a_host(rows: DataFrame) -> int:
    return rows.groupBy("host").count().agg(F.max("count")).first()[0] or 0


def host_wrappers(pages: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """One row per host of ``pages`` (host, html): its wrapper as JSON and the number of its pages."""
    schema = "host string, wrapper string, pages long"
    streams = pages.where("host is not null").select("host", "html").mapInPandas(_page_streams, schema)
    streams = streams.checkpoint()
    while (groups := math.ceil(_most_of_a_host(streams) / group_size)) > 1:
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
        streams = streams.withColumn("part", part).groupBy("host", "part").applyInPandas(_align_group, schema).checkpoint()
    return streams.groupBy("host").applyInPandas(_align_group, schema)


class HostRules(NamedTuple):
    """What a host's wrapper says of the blocks aligned with each of its items, and of the elements around them."""

    keys: list[str]
    fixed: list[dict[str, int]]
    links: list[bool]
    repeated: list[bool]
    frames: frozenset[tuple[str, ...]]
    in_articles: bool


def _rules(items: list[dict], pages: int) -> HostRules:
    fixed = [i["fixed"] if pages >= LEAST_PAGES and not i["optional"] else {} for i in items]
    links = [i["links"] > 0.5 * i["size"] for i in items]
    changing: Counter[tuple[str, ...]] = Counter()
    for item, own, linked in zip(items, fixed, links, strict=True):
        if not linked:
            for name in item["names"]:
                changing[tuple(name.split("\t"))] += (item["size"] - pages * sum(own.values())) / len(item["names"])
    below: Counter[tuple[str, ...]] = Counter()
    for path, size in changing.items():
        below.update({path[:depth]: size for depth in range(1, len(path) + 1)})
    frames = frozenset(path for path, size in below.items() if size >= FRAME_SHARE * changing.total() > 0)
    by_place: Counter[int] = Counter()
    for path, size in changing.items():
        by_place[_place(path, frames)] += size
    if any(fixed) and by_place[0] + by_place[1] <= 0:  # copies of one page do not tell what is the host's own
        return _rules(items, 1)
    return HostRules(_keys(items), fixed, links, [i["repeated"] for i in items], frames, by_place[1] >= by_place[0])


@lru_cache(maxsize=1000)
def _host_rules(wrapper: str, pages: int) -> HostRules:
    return _rules(json.loads(wrapper), pages)


def _notice(path: tuple[str, ...]) -> bool:
    """Whether a text that all pages share within their articles is set apart from the article's own, such as a legal note."""
    tag, _, names = path[-1].partition(".")
    return bool(names) and tag not in HEADINGS


def main_text(page: str, rules: HostRules | None = None) -> str:
    """The article of a page, one line per block."""
    blocks = find_blocks(page)
    items = _stream(blocks)
    rules = rules or _rules(items, 1)
    item_of = {b + k: a + k for a, b, size in SequenceMatcher(None, rules.keys, _keys(items), autojunk=False)
               .get_matching_blocks() for k in range(size)}
    kept, rest = [], iter(blocks)
    for number, item in enumerate(items):
        at = item_of.get(number)
        for path, text, _ in islice(rest, item["blocks"]):
            place = _place(path, rules.frames)
            own = at is not None and (xxhash.xxh64_hexdigest(text) in rules.fixed[at] and (place < 1 or _notice(path))
                                      or rules.links[at] and (rules.repeated[at] or not place))
            if place >= 0 and not own:
                kept.append((place, text))
    inside = [text for place, text in kept if place] if rules.in_articles else []
    return "\n".join(inside or [text for _, text in kept])


def extracted(html: Column | str, wrapper: Column | str, pages: Column | str) -> Column:
    """The main text of pages, given their host's wrapper and its number of pages."""
    @F.pandas_udf("string")
    def of(htmls: pd.Series, wrappers: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", _host_rules(w, n) if isinstance(w, str) else None)
                          for h, w, n in zip(htmls, wrappers, counts, strict=True)], dtype=object)

    return of.asNondeterministic()(html, wrapper, pages)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and its number of code points."""
    rows = pages.select("page_id", "url", "html", F.expr("try_parse_url(url, 'HOST')").alias("host"))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD))
    wrappers = host_wrappers(rows).select("*", F.expr(f"explode(sequence(0L, {SPREAD - 1}L)) as part"))
    return rows.withColumn("part", part).join(wrappers, ["host", "part"], "left").select(
        "page_id", "url", extracted("html", "wrapper", F.coalesce("pages", F.lit(0))).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
