"""Main text of web pages, through wrappers inferred from pages of the same host.

A page is a stream of tags and texts. The wrapper of a host is a union-free regular
expression over such streams: the pages' streams are aligned one after another; where
texts differ, the wrapper gets a text slot, where tags differ, an optional group, and
where a group follows itself, a repeated one. As tags nest, the expression is kept as a
tree, and groups are elements with all they hold.

Wrappers are merged first within each task and then by host, in steps, so all pages take
part and no task sees more than the wrappers of some others. A group belongs to the main
text unless its tag or class says that it is a menu, notice, advert or the like. Outside
article and main elements it must also hold a text slot, as text that all pages of a host
share belongs to the template, and most of its text in the whole host must not be links.
Of what is left, only article and main elements count on pages where they hold text.

A null page has an empty text. A page without a host is matched with others like it.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import stored

TOKENS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)>?|<[!?][^>]*>?", re.S | re.I)
ATTRIBUTES = re.compile(r"([^\s=\"'/>]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NAMING = {"class", "id", "role"}
VOID = {*"area base br col embed hr img input link meta param source track wbr".split()}
BLOCKS = {*("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 "
            "h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul").split()}
CLOSED_BY_BLOCK = {"p"}  # an open paragraph ends where a block starts
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOT_TEXT = {*"head nav footer header aside form button select iframe object svg canvas audio video menu dialog".split()}
SAYS_NOT_TEXT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|legal|login|masthead|"
    r"menu|modal|nav\w*|newsletter|notice|pagination|pager|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|"
    r"side|skip|social|sponsor\w*|subscribe|tags?|toolbar|widget)(?:$|[\s_-])", re.I)
LAYOUT = re.compile(r"^(?:no|has|with|without|hide|is)[_-]", re.I)  # "no-sidebar" tells how a page looks, not what a group is
HEADINGS = {*"h1 h2 h3 h4 h5 h6".split()}
ARTICLE = re.compile(r"^(?:article|main)\b|[ .](?:article|main|content|post|entry)(?:[_-]?(?:body|content|text))?(?: |$)", re.I)

MAX_DEPTH = 150  # elements nested deeper stand beside each other
TEMPLATE_PAGES = 3  # pages on which a text must be the same to count as the host's own


@lru_cache(maxsize=100_000)
def is_aside(label: str) -> bool:
    """Whether a group's tag, class, id or role says that it isn't main text."""
    tag, _, names = label.partition(" ")
    if tag in NOT_TEXT or tag == "main":
        return tag != "main"
    names = " ".join(name for name in names.split() if not LAYOUT.match(name))
    if tag in HEADINGS:
        names = re.sub("header", "", names, flags=re.I)
    return bool(SAYS_NOT_TEXT.search(names))


class Node:
    """An element of a page: its label (tag, class and id), and texts and elements in order."""

    __slots__ = ("tag", "label", "parts")

    def __init__(self, tag: str, label: str):
        self.tag, self.label, self.parts = tag, label, []


def parse(page: str) -> Node:
    """The page's elements as a tree; tags that are never closed end with what holds them."""
    root = Node("html", "html")
    open_ = [root]
    too_deep: Counter[str] = Counter()
    at = 0
    for token in TOKENS.finditer(page):
        if token.start() > at:
            open_[-1].parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if token[2] and too_deep[tag]:
            too_deep[tag] -= 1
            continue
        if token[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if depth and (tag in BLOCKS or not any(n.tag in BLOCKS for n in open_[depth + 1:])):
                del open_[depth:]
            continue
        if tag in BLOCKS:
            ends = SIBLINGS.get(tag, CLOSED_BY_BLOCK)
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag in ends:
                    del open_[i:]
                    break
                if open_[i].tag in BLOCKS:
                    break
        names = " ".join(sorted({x for m in ATTRIBUTES.finditer(token[4]) if m[1].lower() in NAMING
                                 for x in (m[2] or m[3] or m[4] or "").split()}))
        node = Node(tag, f"{tag} {re.sub(r'[0-9]+', '0', names)}".strip())
        open_[-1].parts.append(node)
        if tag in VOID or token[4].endswith("/"):
            continue
        if len(open_) < MAX_DEPTH:
            open_.append(node)
        else:
            too_deep[tag] += 1
    if at < len(page):
        open_[-1].parts.append(page[at:])
    return root


def infer(node: Node, linked: bool = False) -> dict:
    """The wrapper of one element: label, groups in order, characters of text and of links.

    Inline elements are part of the text around them. ``same`` is a hash of the text, and
    null for a text slot, which differs between pages.
    """
    wrapper = {"label": node.label, "groups": [], "text": 0, "links": 0, "times": "one", "pages": 1}
    texts: list[str] = []

    def read(inner: Node, linked: bool) -> None:
        for part in inner.parts:
            if isinstance(part, str):
                texts.append(part)
                size = len(part.strip())
                wrapper["text"] += size
                wrapper["links"] += size * linked
            elif part.tag in BLOCKS or is_aside(part.label):
                wrapper["groups"].append(infer(part, linked or part.tag == "a"))
            else:
                read(part, linked or part.tag == "a")

    read(node, linked)
    wrapper["groups"] = fold(wrapper["groups"])
    wrapper["same"] = crc32(" ".join("".join(texts).split()).encode("utf-8", "replace"))
    return wrapper


def fold(groups: list[dict]) -> list[dict]:
    """Groups that follow themselves become one repeated group."""
    folded: list[dict] = []
    for group in groups:
        if folded and folded[-1]["label"] == group["label"]:
            folded[-1] = align(folded[-1], group) | {"times": "many"}
        else:
            folded.append(group)
    return folded


def align(a: dict, b: dict) -> dict:
    """One wrapper that matches all that either does; both have the same label."""
    groups, rest = [], list(b["groups"])
    for group in a["groups"]:
        at = next((i for i, other in enumerate(rest) if other["label"] == group["label"]), None)
        if at is None:
            groups.append(optional(group))
        else:
            groups += [optional(other) for other in rest[:at]]
            groups.append(align(group, rest[at]))
            rest = rest[at + 1:]
    groups += [optional(other) for other in rest]
    times = {a["times"], b["times"]}
    return {"label": a["label"], "groups": fold(groups), "text": a["text"] + b["text"], "links": a["links"] + b["links"],
            "pages": a["pages"] + b["pages"], "same": a["same"] if a["same"] == b["same"] else None,
            "times": "many" if "many" in times else "optional" if "optional" in times else "one"}


def optional(group: dict) -> dict:
    return group if group["times"] == "many" else group | {"times": "optional"}


def slots(wrapper: dict) -> dict[str, bool]:
    """Which groups, by the path of their labels, hold main text."""
    wanted: dict[str, bool] = {}

    def sums(group: dict) -> tuple[int, int]:
        inner = [sums(g) for g in group["groups"]]
        return group["text"] + sum(t for t, _ in inner), group["links"] + sum(n for _, n in inner)

    def visit(group: dict, path: str, inside: bool = False) -> None:
        text, links = sums(group)
        inside = inside or bool(ARTICLE.search(group["label"]))  # there, titles and references may be links
        template = has_slots and group["same"] is not None and group["pages"] >= TEMPLATE_PAGES and not group["groups"]
        if is_aside(group["label"]) or ((2 * links > text or template) and not inside):
            wanted.setdefault(path, False)
            return
        wanted[path] = True
        for inner in group["groups"]:
            visit(inner, f"{path}/{inner['label']}", inside)

    def varies(group: dict) -> bool:
        return group["same"] is None or any(map(varies, group["groups"]))

    has_slots = varies(wrapper)  # copies of one page don't tell template and text apart
    for group in wrapper["groups"]:
        visit(group, f"html/{group['label']}")
    return wanted


def main_text(page: str, wanted: dict[str, bool]) -> str:
    """The text in wanted slots, of articles where the page has some: a line for each block, white space evened out."""
    tree = parse(page)
    return text_of(tree, wanted, only_articles=True) or text_of(tree, wanted, only_articles=False)


def text_of(tree: Node, wanted: dict[str, bool], only_articles: bool) -> str:
    blocks: list[list[str]] = [[]]

    def read(node: Node, path: str, inside: bool) -> None:
        for part in node.parts:
            if isinstance(part, str):
                if inside:
                    blocks[-1].append(part)
                continue
            block = part.tag in BLOCKS
            if block or is_aside(part.label):
                below = f"{path}/{part.label}"
                if not wanted.get(below, False):
                    continue
                if block:
                    blocks.append([])
                read(part, below, inside or bool(ARTICLE.search(part.label)))
                if block:
                    blocks.append([])
            elif part.tag in VOID:
                if inside:
                    blocks[-1].append(" ")
            else:
                read(part, path, inside)

    read(tree, "html", not only_articles)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def merge_wrappers(wrappers: DataFrame) -> DataFrame:
    """One wrapper for each host and share, from rows of host, share and wrapper."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for host, share, wrapper in zip(*map(pa.Array.to_pylist, batch.columns)):
                new = json.loads(wrapper)
                found[host, share] = align(found[host, share], new) if (host, share) in found else new
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in found], pa.string()), pa.array([s for _, s in found], pa.int32()),
             pa.array([json.dumps(w) for w in found.values()], pa.string())], ["host", "share", "wrapper"])

    return wrappers.select("host", "share", "wrapper").repartition("host", "share").mapInArrow(merge, "host string, share int, wrapper string")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper, from pages with host and html."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for host, page in zip(*map(pa.Array.to_pylist, batch.columns)):
                new = infer(parse(page or ""))
                found[host] = align(found[host], new) if host in found else new
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())],
            ["host", "wrapper"])

    each = pages.select("host", "html").mapInArrow(collect, "host string, wrapper string")
    shares = merge_wrappers(each.withColumn("share", F.pmod(F.spark_partition_id(), F.lit(64))))
    return merge_wrappers(shares.withColumn("share", F.lit(0))).select("host", "wrapper")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """key, url and text of every page."""
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(key), F.col(url), host.alias("host"), F.col(page).alias("html"))
    wrappers = stored(infer_wrappers(rows), "wrappers")
    joined = rows.join(wrappers, "host", "left").select(key, url, "html", "wrapper")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = lru_cache(maxsize=1000)(lambda wrapper: slots(json.loads(wrapper)))
        for batch in batches:
            texts = [main_text(p.as_py() or "", wanted(w.as_py())) for p, w in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             [key, url, "text"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return joined.mapInArrow(extract, f"`{key}` {kinds[key]}, `{url}` {kinds[url]}, text string")
