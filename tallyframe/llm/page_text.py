"""Main text of web pages by belief propagation over the page's element tree.

Every block element is a node that is either content or not. A node's own look
(its tag, the words in its class and id, how much of its text is links, how long
the text is) speaks for one of the two, and a potential couples it with its
parent. Messages pass from the leaves to the root and back; the product of both
gives each node's marginal, and the text of likely content nodes is kept. The
tables are counted from labelled pages: a few written ones that come with the
library, and pages whose own markup names the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table

# Pages with an article element that are learned from, at most, chosen by a hash of their ids.
TRAINING_PAGES = 500

BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SILENT = frozenset("head svg button select datalist option object".split())
# All that may stand in a head; anything else ends one that is not closed.
HEAD = frozenset("base basefont bgsound link meta".split())
CLOSES_P = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html", "li", "dt", "dd"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "menu", "dl", "table"}

GROUPS = {
    **dict.fromkeys(("nav", "menu"), "menu"), **dict.fromkeys(("footer", "address"), "footer"), "header": "header",
    **dict.fromkeys(("aside", "dialog"), "aside"), **dict.fromkeys(("form", "fieldset", "legend"), "form"),
    **dict.fromkeys(("article", "main"), "article"), **dict.fromkeys(("div", "section"), "box"),
    **dict.fromkeys(("html", "body"), "page"), **dict.fromkeys(("ul", "ol", "li"), "list"),
}
NOISE = (
    "advert", "sponsor", "promo", "banner", "menu", "nav", "sidebar", "comment", "disqus", "footer", "header", "cookie",
    "consent", "notice", "alert", "popup", "modal", "share", "social", "related", "recommend", "newsletter", "subscribe",
    "breadcrumb", "widget", "login", "search", "copyright", "contentinfo", "complementary", "toolbar", "pagination",
)
MAIN = ("article", "content", "post", "entry", "story", "main", "body", "text")


# Every quote matches in one way only, so that a page cut off inside a tag takes no longer than others.
# Comments and declarations, elements whose content is no markup, tags (quoted values may hold ">"), and text.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(script|style|textarea|title|noscript|template|iframe)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1[^>]*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+(?=>)|[^>]*+)>|<[/a-z][^<>]*\Z|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([a-z][\w-]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""", re.IGNORECASE)


@dataclass
class Node:
    tag: str
    parent: int
    hint: str
    marked: bool
    size: int = 0
    linked: int = 0
    look: tuple[str, ...] = ()


@dataclass
class Page:
    """The block elements of a page in order, and its text by the block that holds it."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, "none", False)])
    texts: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.open: list[int] = [0]
        self.pending: list[str] = []
        self.silent: list[str] = []
        self.links = self.paragraphs = 0

    def feed(self, html: str) -> None:
        for m in TOKEN.finditer(html):
            if m[5]:
                self.handle_data(unescape(m[5]) if "&" in m[5] else m[5])
            elif m[2]:
                self.handle_endtag(m[3].lower())
            elif m[3]:
                self.handle_starttag(m[3].lower(), m[4])
        self.flush()

    def handle_starttag(self, tag: str, attributes: str) -> None:
        if tag == "body" or (self.silent == ["head"] and tag not in HEAD | SILENT):
            self.silent = []
        if tag == "svg" and attributes.endswith("/"):
            return
        if self.silent or tag in SILENT:
            self.silent += [tag] if tag in SILENT else []
        elif tag == "br":
            self.pending.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag in BLOCKS:
            self.flush()
            if tag in CLOSES_P and self.paragraphs:
                self.close_to({"p"}, HOLDERS | {"td", "th"})
            if tag in SIBLINGS:
                self.close_to(SIBLINGS[tag], HOLDERS)
            if tag == "hr":
                return
            hint, marked = described(attributes) if attributes else ("none", False)
            self.nodes.append(Node(tag, self.open[-1], hint, marked))
            self.open.append(len(self.nodes) - 1)
            self.paragraphs += tag == "p"

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.flush()
            self.close_to({tag}, {"td", "th", "table"} - {tag} if tag not in HOLDERS | {"tr", "body", "html"} else set())

    def close_to(self, tags: set[str], stops: set[str]) -> None:
        """Close the innermost open element of these tags, and all inside it, unless a stop is nearer."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[i]].tag
            if tag in tags:
                self.paragraphs -= sum(self.nodes[k].tag == "p" for k in self.open[i:])
                del self.open[i:]
                return
            if tag in stops:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pending.append(data)
            size = len(data) - data.count(" ")
            self.nodes[self.open[-1]].size += size
            self.nodes[self.open[-1]].linked += size * self.links

    def flush(self) -> None:
        text = " ".join("".join(self.pending).split())
        if text:
            self.texts.append((self.open[-1], text))
        self.pending, self.links = [], 0


def described(attributes: str) -> tuple[str, bool]:
    """What the class, id and role of an element hint at, and whether it is marked as main text."""
    found = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in ATTRIBUTE.finditer(attributes)]
    names = " ".join(value for name, value in found if name in ("class", "id", "role"))
    words = names.replace("-", " ").replace("_", " ").split()
    noise = any(x in names for x in NOISE) or "ad" in words or "ads" in words
    hint = "noise" if noise else "main" if any(x in names for x in MAIN) else "none"
    return hint, any(name == "data-main" for name, _ in found)


def parse(html: str) -> Page:
    """The page's tree, with the look of every node."""
    page = Page()
    page.feed(html)
    nodes = page.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].size += node.size
        nodes[node.parent].linked += node.linked
    for node in nodes:
        share = node.linked / node.size if node.size else 0
        links = "links:" + ("none" if share < 0.05 else "some" if share < 0.5 else "most")
        length = "size:" + str(min(4, int(math.log(node.size + 1, 5))))
        node.look = ("tag:" + GROUPS.get(node.tag, "text"), "hint:" + node.hint, links, length)
    return page


@dataclass
class Potentials:
    """Log tables: each look under both states, and a node's state given its parent's, by kind of element."""

    looks: dict[str, tuple[float, float]]
    pairs: dict[str, list[list[float]]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of content for every node: sum-product up to the root and down again."""
        tables = {kind: [[math.exp(x) for x in row] for row in table] for kind, table in self.pairs.items()}
        joined = [tables.get(node.look[0], tables[""]) if node.look else tables[""] for node in nodes]
        own, up = [], []
        for node in nodes:
            a, b = (sum(self.looks.get(x, (0.0, 0.0))[s] for x in node.look) for s in (0, 1))
            own.append([1.0, math.exp(min(30.0, b - a))] if b < a + 30 else [math.exp(-30.0), 1.0])
        for i in range(len(nodes) - 1, 0, -1):
            a, b = own[i]
            pairs = joined[i]
            message = [pairs[s][0] * a + pairs[s][1] * b for s in (0, 1)]
            total = message[0] + message[1]
            up.append([message[0] / total, message[1] / total])
            above = own[nodes[i].parent]
            above[0] *= up[-1][0]
            above[1] *= up[-1][1]
            scale = above[0] + above[1]
            above[0], above[1] = above[0] / scale, above[1] / scale
        up.append([1.0, 1.0])
        up.reverse()
        out = [own[0][1] / (own[0][0] + own[0][1])]
        for i in range(1, len(nodes)):
            # The parent's belief without this node's own message.
            chance, pairs = out[nodes[i].parent], joined[i]
            a, b = (1 - chance) / max(up[i][0], 1e-300), chance / max(up[i][1], 1e-300)
            x = (a * pairs[0][0] + b * pairs[1][0]) * own[i][0]
            y = (a * pairs[0][1] + b * pairs[1][1]) * own[i][1]
            out.append(y / (x + y))
        return out


def labels(nodes: list[Node]) -> list[bool]:
    """Content as the markup has it: inside a marked (else an article) element, but not inside its extras."""
    marked = any(n.marked for n in nodes)
    out: list[bool] = []
    for node in nodes:
        inside = out[node.parent] if node.parent >= 0 else False
        begins = node.marked if marked else node.tag in ("article", "main")
        extra = node.tag in ("nav", "aside", "form", "footer") or node.hint == "noise"
        out.append((inside or begins) and not (extra and not node.marked))
    return out


def count(nodes: list[Node]) -> Counter[tuple[str, int]]:
    """How often each look and each pair of parent and child occurs under each state."""
    out: Counter[tuple[str, int]] = Counter()
    states = labels(nodes)
    for node, state in zip(nodes, states, strict=True):
        out.update((look, int(state)) for look in node.look)
        if node.parent >= 0:
            for kind in {"", *node.look[:1]}:
                out[f"pair:{kind}:{int(states[node.parent])}", int(state)] += 1
    return out


def learn(pages: DataFrame) -> Potentials:
    """Count the tables over the library's labelled pages and those of ``pages`` with an article element.

    Both sources weigh the same, however many pages there are.
    """
    own: Counter[tuple[str, int]] = Counter()
    text = resources.files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    for html in text.split("<!-- page -->"):
        own += count(parse(html).nodes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                found += count(parse(html).nodes)
        looks, states = zip(*found, strict=True) if found else ((), ())
        columns = [pa.array(looks, pa.string()), pa.array(states, pa.int32()), pa.array(list(found.values()), pa.int64())]
        yield pa.record_batch(columns, ["look", "state", "n"])

    told = pages.where(F.lower("html").contains("<article") & F.col("page_id").isNotNull())
    picked = told.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    sample = pages.select("page_id", "html").join(F.broadcast(picked), "page_id").where(F.col("html").isNotNull())
    rows = sample.select("html").mapInArrow(counted, "look string, state int, n bigint").groupBy("look", "state").agg(F.sum("n")).collect()
    other = Counter({(look, state): n for look, state, n in rows})
    weight = own.total() / max(1, other.total())
    n = {k: own[k] + weight * other[k] for k in {*own, *other}}

    def table(look: str, kind: str) -> tuple[float, float]:
        total = [sum(v for (x, s), v in n.items() if s == state and x.startswith(kind)) for state in (0, 1)]
        return tuple(math.log((n.get((look, s), 0) + 0.5) / (total[s] + 4)) for s in (0, 1))

    looks = {x: table(x, x.split(":")[0] + ":") for x in {x for x, _ in n} if not x.startswith("pair:")}
    pairs = {}
    for kind in {"", *(x for x in looks if x.startswith("tag:"))}:
        rows = [[n.get((f"pair:{kind}:{parent}", s), 0) + 0.5 for s in (0, 1)] for parent in (0, 1)]
        pairs[kind] = [[math.log(x / sum(row)) for x in row] for row in rows]
    return Potentials(looks, pairs)


def extract(html: str | None, potentials: Potentials) -> str:
    page = parse(html or "")
    chance = potentials.marginals(page.nodes)
    return "\n".join(text for node, text in page.texts if chance[node] >= 0.5)


def main_text(pages: DataFrame, potentials: Potentials) -> DataFrame:
    """``(page_id, url, text)`` of every row; the text is empty for null, empty and contentless pages.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by one line break in page order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                text = [extract(x, potentials) for x in part.column("html").to_pylist()]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(text, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages and its length."""
    pages = read_table(spark, tables_dir, "pages")
    return main_text(pages, learn(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
