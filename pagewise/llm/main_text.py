"""Main text of web pages by minimum-cut labelling of their blocks.

A page is a row of text blocks. A small linear classifier gives each block a cost for
being called boilerplate and a cost for being called content. Blocks that follow each other and
blocks that share a parent element pay for getting different labels. The cheapest labelling
of all blocks is a minimum cut between content and boilerplate, found by maximum flow.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.tables import clear_names, read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no text of the page.
SILENT = frozenset("script style template noscript head title svg math canvas iframe object audio video select option textarea button datalist".split())
#: Elements of which only the own end tag ends the text.
RAW = frozenset("script style title textarea iframe noscript".split())
#: Elements that do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Open elements that an opening tag closes: a paragraph ends where a block begins, an item where the next begins.
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTENT_ELEMENTS = frozenset(("article", "main"))
FRAME_ELEMENTS = frozenset("nav header footer aside form menu dialog".split())
#: Names that sites give to the elements around boilerplate, as parts of class, id and role.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted recommended related replies reply respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, the names of articles that are not the page's own.
OTHER_ARTICLES = frozenset("ad ads advert advertisement comment comments promo promoted recommended related replies reply sponsored".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())

#: Classifier weights, in natural logarithms of odds for content.
BIAS = 0.2
INSIDE_CONTENT, INSIDE_FRAME, FRAME_NAME, CONTENT_NAME = 6.0, -14.0, -14.0, 2.0
LINK_SHARE, LENGTH, SENTENCE = -4.0, 0.5, 0.7
#: What neighbours and siblings pay for different labels.
NEXT_BLOCK, SAME_PARENT = 0.4, 0.6

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class Element:
    tag: str
    number: int
    silent: bool
    content: bool
    frame: bool
    named_content: bool
    #: Numbers of the elements with a frame name that this one is or is in, and those of them around its article.
    named_frames: tuple[int, ...] = ()
    around_content: tuple[int, ...] = ()


@dataclass(slots=True)
class Block:
    parent: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    named_frame: bool = False


def _element(tag: str, attributes: str, parent: Element, number: int) -> Element:
    hidden, names = False, set()
    if attributes:
        for name, *values in _ATTRIBUTE.findall(attributes):
            value = "".join(values).lower()
            if name.lower() in ("hidden", "aria-hidden"):
                hidden |= name.lower() == "hidden" or value == "true"
            else:
                names.update(_NAME.findall(value))
    content = tag in CONTENT_ELEMENTS
    own_article = content and (tag == "main" or not names & OTHER_ARTICLES)
    if names & CONTENT_NAMES:
        names.discard("header")  # the header of a post holds its title
    named_frame = bool(names & FRAME_NAMES) and tag not in ("html", "body") and not content
    # the header of an article holds its title, that of the page does not
    frame = tag in FRAME_ELEMENTS and not (tag == "header" and parent.content)
    return Element(
        tag,
        number,
        parent.silent or hidden or tag in SILENT,
        parent.content or content,
        parent.frame or frame,
        parent.named_content or bool(names & CONTENT_NAMES),
        (*parent.named_frames, number) if named_frame else parent.named_frames,
        parent.named_frames if own_article else parent.around_content,
    )


def _mark_frames(blocks: list[Block]) -> None:
    """Set ``named_frame`` of the blocks inside an element with a frame name.

    An element around most of the text of articles lays out the page, whatever its name; comments
    and links to other articles, which may be articles too, are not most of it.
    """
    total, held = 0, Counter()
    for b in blocks:
        e = b.parent
        if e.content and not e.frame and e.named_frames == e.around_content:
            total += len(b.text)
            held.update(dict.fromkeys(e.around_content, len(b.text)))
    for b in blocks:
        b.named_frame = any(2 * held[f] <= total for f in b.parent.named_frames)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, white space inside each made one space."""
    root = Element("", 0, False, False, False, False)
    stack, blocks, block, links, at, count = [root], [], None, 0, 0, 0

    def text(part: str) -> None:
        nonlocal block
        top = stack[-1]
        if not part or top.silent:
            return
        if block is None:
            owner = next(e for e in reversed(stack) if e.tag not in INLINE)
            block = Block(owner)
            blocks.append(block)
        part = html.unescape(part)
        block.parts.append(part)
        if links:
            block.linked += len(part)

    while tag := _TAG.search(page, at):
        text(page[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name == "br":
            text(" ")
            continue
        if name not in INLINE:
            block = None
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if depth:
                links -= sum(e.tag == "a" for e in stack[depth:])
                del stack[depth:]
            continue
        if name in VOID or attributes.endswith("/") and name in ("svg", "path"):
            continue
        # an unclosed paragraph, with all inline elements left open in it, ends where the next block begins
        ended = ENDS_ITSELF.get(name, set()) | (set() if name in INLINE else {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ended:
                links -= sum(e.tag == "a" for e in stack[i:])
                del stack[i:]
                break
            if stack[i].tag not in INLINE and stack[i].tag not in ("td", "th"):
                break
        count += 1
        stack.append(_element(name, attributes, stack[-1], count))
        links += name == "a"
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
    text(page[at:])
    for b in blocks:
        b.text = _SPACE.sub(" ", "".join(b.parts)).strip()
    blocks = [b for b in blocks if b.text]
    _mark_frames(blocks)
    return blocks


def log_odds(block: Block) -> float:
    """How much more likely a block is content than boilerplate, by its place, links and length."""
    e, length = block.parent, len(block.text)
    score = BIAS + LENGTH * (math.log10(length + 1) - 1) + LINK_SHARE * min(1.0, block.linked / length)
    score += INSIDE_CONTENT * e.content + INSIDE_FRAME * e.frame + FRAME_NAME * block.named_frame + CONTENT_NAME * e.named_content
    return score + SENTENCE * (block.text[-1] in ".!?…\"”»")


def minimum_cut(gains: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling that loses least: node i is True for ``gains[i]`` > 0, and an edge costs if its ends differ.

    Nodes whose own gain outweighs all their edges are settled first and pass
    their edges on to their neighbours' gains; the rest is solved by shortest augmenting paths.
    """
    gains, near = list(gains), [{} for _ in gains]
    for (a, b), cost in edges.items():
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    label: list[bool | None] = [None] * len(gains)
    waiting = deque(range(len(gains)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(gains[i]) >= sum(near[i].values()):
            label[i] = gains[i] > 0
            for j, cost in near[i].items():
                gains[j] += cost if label[i] else -cost
                del near[j][i]
                waiting.append(j)
    open_nodes = [i for i, x in enumerate(label) if x is None]
    if not open_nodes:
        return [bool(x) for x in label]
    source, sink = -1, -2
    capacity: dict[int, dict[int, float]] = {i: dict(near[i]) for i in open_nodes} | {source: {}, sink: {}}
    for i in open_nodes:
        capacity[source][i], capacity[i][source] = max(gains[i], 0.0), 0.0
        capacity[i][sink], capacity[sink][i] = max(-gains[i], 0.0), 0.0
    while True:
        before, queue = {source: source}, deque([source])
        while queue and sink not in before:
            i = queue.popleft()
            for j, left in capacity[i].items():
                if left > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        if sink not in before:
            return [i in before if x is None else x for i, x in enumerate(label)]
        path, i = [], sink
        while i != source:
            path.append((before[i], i))
            i = before[i]
        flow = min(capacity[a][b] for a, b in path)
        for a, b in path:
            capacity[a][b] -= flow
            capacity[b][a] += flow


def main_text(page: str | None) -> str:
    """The blocks of a page that are content, joined by single spaces; empty if there are none."""
    found = blocks_of(page or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            edges[i - 1, i] = NEXT_BLOCK
        if (j := last.get(block.parent.number)) is not None:
            edges[j, i] = edges.get((j, i), 0.0) + SAME_PARENT
        last[block.parent.number] = i
    keep = minimum_cut([log_odds(b) for b in found], edges)
    return " ".join(b.text for b, kept in zip(found, keep, strict=True) if kept)


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with ``text`` (the main text) and ``n_chars`` (its code points) instead of columns of these names.

    A null or empty page has an empty text. Every row is handled by itself, whole.
    """

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x) for x in column.to_pylist()], pa.string())

    out = pages.withColumn("_main", texts(F.col(page)))
    return clear_names(out, ["text", "n_chars"]).select("*", F.col("_main").alias("text"), F.length("_main").cast("long").alias("n_chars")).drop("_main")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
