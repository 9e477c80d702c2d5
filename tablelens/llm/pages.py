"""Main text of web pages, by a tree-structured graphical model over the page's elements.

Each block element is a node that is content or not. A node's own features (tag, names in its
class and id, text and link lengths) give its potential, and another one ties it to its
parent. Messages passed from the leaves to the root and back give each node's exact chance of
being content. Weights are fitted to labelled pages by gradient ascent on their likelihood.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.sampling import bounded_sample

#: Elements that are part of the running text around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style noscript template iframe object svg canvas select textarea button datalist".split())
#: Opening one of these ends an open one of the second list.
ENDS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option", "body": "head"}
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split())
MAIN_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset("nav footer header aside form menu dialog".split())
#: Names in tags, classes, ids and roles that speak for and against content, before any page is seen.
MAIN_NAMES = frozenset("article main content post entry story text body".split())
SIDE_NAMES = frozenset(
    "nav navigation navbar menu breadcrumb breadcrumbs footer header masthead banner sidebar aside ad ads advert advertisement sponsor sponsored promo "
    "cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login form search share social related recommended comment comments "
    "reply replies discussion disqus copyright legal pagination pager widget toolbar".split()
)
PRIOR = {"bias": 0.0, "names:main": 3.0, "names:side": -6.0, "pair:same": 2.0}

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+)|/)")
#: What follows a tag's name, one attribute at a time. A quote only opens a value after an equals
#: sign; one that is never closed is a plain character.
_ATTRIBUTE = re.compile(r"[\s/]*+(?:(>)|([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+)")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}
_NAMED_BY = frozenset(("class", "id", "role"))
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Markup(NamedTuple):
    """A piece of markup: its place, the tag's name (empty for comments and the like), and what it says."""

    begin: int
    end: int
    tag: str
    closing: bool
    names: list[str]
    empty: bool


def next_markup(html: str, at: int) -> Markup | None:
    """The first comment, declaration or tag from ``at`` on; each character is read about once.

    One that never ends reaches to the end of the page.
    """
    found = _MARKUP.search(html, at)
    if not found:
        return None
    at = found.end()
    if not found[3]:
        mark = "-->" if found[1] else ">"
        end = html.find(mark, at)
        return Markup(found.start(), end + len(mark) if end >= 0 else len(html), "", False, [], False)
    names: list[str] = []
    if html.startswith(">", at):
        return Markup(found.start(), at + 1, found[3].lower(), bool(found[2]), names, False)
    while part := _ATTRIBUTE.match(html, at):
        if part[1]:
            return Markup(found.start(), part.end(), found[3].lower(), bool(found[2]), names, html[part.end() - 2] == "/")
        at = part.end()
        if part[2].lower() in _NAMED_BY:
            names += (name.lower() for name in _PARTS.findall(part[3] or part[4] or part[5] or ""))
    return Markup(found.start(), len(html), "", False, [], False)


class Node:
    """A block element: tag, parent's index, names, direct text pieces by place, text in links."""

    __slots__ = ("tag", "parent", "names", "size", "linked", "hidden")

    def __init__(self, tag: str, parent: int, names: list[str], hidden: bool):
        self.tag, self.parent, self.names, self.hidden = tag, parent, names, hidden
        self.size = self.linked = 0


def read_page(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, parents first, and the text pieces with their element.

    Unclosed elements end with their parent, and closing tags without an opening one are
    passed over. A line break counts as a blank.
    """
    nodes, texts, stack, links, at = [Node("page", -1, [], False)], [], [0], 0, 0
    opened: Counter[str] = Counter()

    def add(text: str) -> None:
        node = nodes[stack[-1]]
        if text and not node.hidden:
            text = unescape(text)
            texts.append((stack[-1], text))
            size = len(text.strip())
            node.size += size
            node.linked += size if links > 0 else 0

    while found := next_markup(html, at):
        add(html[at : found.begin])
        at, tag, closing = found.end, found.tag, found.closing
        if tag == "a":
            links = max(links - 1, 0) if closing else 1
        if tag == "br":
            add(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        if closing:
            if opened[tag]:
                depth = next(k for k in range(len(stack) - 1, 0, -1) if nodes[stack[k]].tag == tag)
                opened.subtract(nodes[k].tag for k in stack[depth:])
                del stack[depth:]
                links = 0
            continue
        ends = ENDS.get(tag, "p" if tag in CLOSES_P else "").split()
        if nodes[stack[-1]].tag in ends:
            opened[nodes[stack.pop()].tag] -= 1
        nodes.append(Node(tag, stack[-1], found.names, nodes[stack[-1]].hidden or tag in HIDDEN))
        if tag in _RAW_END:
            end = _RAW_END[tag].search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not found.empty:
            stack.append(len(nodes) - 1)
            opened[tag] += 1
    add(html[at:])
    return nodes, texts


def node_features(node: Node, parent: str) -> list[str]:
    """Names of the features that a node has; ``parent`` is its parent's tag."""
    out = ["bias", f"tag:{node.tag}", f"under:{parent}", f"size:{min(node.size, 4000).bit_length()}"]
    if node.size:
        out.append(f"links:{4 * node.linked // node.size}")
    names = {node.tag, *node.names}
    if names & SIDE_NAMES and not (node.tag == "header" and parent in MAIN_TAGS and not SIDE_NAMES.intersection(node.names)):
        out.append("names:side")
    elif names & MAIN_NAMES and node.tag != "body":
        out.append("names:main")
    return out


class Marginals(NamedTuple):
    """Chance of content for each node, and of sharing its parent's label."""

    content: list[float]
    same: list[float]


def sum_product(parents: list[int], scores: list[float], tie: float) -> Marginals:
    """Exact marginals on a tree: messages go up to the root, then back down.

    ``scores`` are log-odds of content by a node's own features; ``tie`` is the log-potential
    of a node and its parent having one label. Parents stand before their children.
    """
    count, bond = len(parents), math.exp(-tie)
    one = [1 / (1 + math.exp(-max(min(x, 30.0), -30.0))) for x in scores]
    yes, no = one[:], [1 - x for x in one]
    up = [(0.5, 0.5)] * count
    for i in range(count - 1, 0, -1):
        total = yes[i] + no[i]
        a, b = yes[i] / total, no[i] / total
        yes[i], no[i] = a, b
        to_yes, to_no = a + b * bond, a * bond + b
        up[i] = to_yes, to_no
        p = parents[i]
        yes[p] *= to_yes
        no[p] *= to_no
        if yes[p] + no[p] < 1e-100:
            yes[p], no[p] = yes[p] * 1e100, no[p] * 1e100
    content, same = [yes[0] / (yes[0] + no[0])] + [0.0] * (count - 1), [1.0] * count
    for i in range(1, count):
        p = parents[i]
        above_yes, above_no = content[p] / up[i][0], (1 - content[p]) / up[i][1]
        joint = above_yes * yes[i], above_yes * no[i] * bond, above_no * yes[i] * bond, above_no * no[i]
        total = sum(joint)
        content[i], same[i] = (joint[0] + joint[2]) / total, (joint[0] + joint[3]) / total
    return Marginals(content, same)


def marked_labels(nodes: list[Node]) -> list[int] | None:
    """Labels from a page's own markup: content is what lies in its article or main element.

    None if the page has no such element.
    """
    if not any(node.tag in MAIN_TAGS for node in nodes):
        return None
    out = [0] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        side = node.tag in SIDE_TAGS - {"header"} or SIDE_NAMES.intersection(node.names)
        out[i] = int((node.tag in MAIN_TAGS or out[node.parent]) and not side and not node.hidden)
    return out


def fit_page_model(pages: DataFrame, sample_rows: int = 300, html: str = "html", id_column: str = "page_id", turns: int = 15, rate: float = 0.1) -> dict[str, float]:
    """Weights learnt from about ``sample_rows`` whole pages that mark their article themselves.

    Each page is learnt twice, the second time with its article and main elements taken for
    plain ones, so that the model can do without that markup. Without such pages the weights
    are those set beforehand.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(html).alias("html")).where(F.col(html).rlike("(?i)<(article|main)[ >]"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"parents": [], "features": [], "labels": []}
            for text in batch["html"].to_pylist():
                nodes, _ = read_page(text)
                labels = marked_labels(nodes)
                if labels:
                    for plain in (False, True):
                        tag = lambda i: "div" if plain and nodes[i].tag in MAIN_TAGS else nodes[i].tag
                        for i, node in enumerate(nodes):
                            node.tag = tag(i)
                        out["parents"].append([node.parent for node in nodes])
                        out["features"].append([" ".join(node_features(node, nodes[max(node.parent, 0)].tag)) for node in nodes])
                        out["labels"].append(labels)
            yield pa.record_batch([pa.array(out["parents"], pa.list_(pa.int32())), pa.array(out["features"], pa.list_(pa.string())), pa.array(out["labels"], pa.list_(pa.int32()))], list(out))

    sample = bounded_sample(rows, F.col("id"), sample_rows).select("html")
    found = sample.mapInArrow(features, "parents array<int>, features array<string>, labels array<int>").collect()
    weights, squares = dict(PRIOR), {}
    pages_read = sorted((row["parents"], [x.split() for x in row["features"]], row["labels"]) for row in found)
    for _ in range(turns):
        for parents, named, labels in pages_read:
            scores = [sum(weights.get(name, 0.0) for name in names) for names in named]
            chances = sum_product(parents, scores, weights["pair:same"])
            slope: dict[str, float] = {}
            for i, names in enumerate(named):
                for name in names:
                    slope[name] = slope.get(name, 0.0) + labels[i] - chances.content[i]
                if i:
                    slope["pair:same"] = slope.get("pair:same", 0.0) + (labels[i] == labels[parents[i]]) - chances.same[i]
            for name, value in slope.items():
                value -= 0.01 * (weights.get(name, 0.0) - PRIOR.get(name, 0.0))
                squares[name] = squares.get(name, 1e-6) + value * value
                weights[name] = weights.get(name, 0.0) + rate * value / math.sqrt(squares[name])
            weights["pair:same"] = max(weights["pair:same"], 0.0)
    return weights


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Text of the blocks that are likelier content than not, in page order."""
    if not html:
        return ""
    nodes, texts = read_page(html)
    scores = [sum(weights.get(name, 0.0) for name in node_features(node, nodes[max(node.parent, 0)].tag)) for node in nodes]
    content = sum_product([node.parent for node in nodes], scores, weights["pair:same"]).content
    out, last = [], -1
    for node, text in texts:
        if content[node] > 0.5:
            out.append(text if node == last else " " + text)
            last = node
        elif text.strip():
            last = -1
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame, weights: dict[str, float], html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its code points.

    They replace input columns of these names. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by one space. Null and empty
    pages have an empty text, as have pages without content.
    """
    pages = pages.drop("text", "n_chars")
    names = pages.columns
    plain = pages.toDF(*(f"c{i}" for i in range(len(names))))
    column = f"c{names.index(html)}"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(value.as_py(), weights).encode("utf-8", "replace").decode() for value in batch[column]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "text"])

    out = plain.mapInArrow(extract, plain.withColumn("text", F.lit("")).schema)
    return out.withColumn("n_chars", F.length("text").cast("long")).toDF(*names, "text", "n_chars")
