"""Main text of web pages from a tree-structured graphical model.

A page's elements form a tree. Every element is main text or not; its tag, its class and id words and the look
of its text speak for one of the two, and a potential between parent and child makes neighbours agree. One
pass of messages up the tree and one down (sum-product) give each element's exact probability of
being main text. The weights are fitted on labelled pages by the gradient of their likelihood.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from math import exp, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carecost.llm.common import read_table, slices
from carecost.llm.labelled_pages import LABELLED_PAGES

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style head title noscript template iframe object svg select textarea button datalist".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: An opening tag ends an open element of these kinds, up to the nearest of the barriers.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BARRIERS = frozenset("ul ol dl table select body html article section div nav aside main footer header".split())
WORD = re.compile(r"[a-z]+")


class Element:
    """One element: its place in the tree, what speaks for its label, and the text it holds itself."""

    __slots__ = ("tag", "parent", "names", "text", "linked", "mark")

    def __init__(self, tag: str, parent: int, attributes: list[tuple[str, str | None]]):
        self.tag, self.parent, self.text, self.linked = tag, parent, 0, 0
        given = dict(attributes)
        self.names = WORD.findall(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        self.mark = True if "main" in given else False if "rest" in given else None


class PageTree(HTMLParser):
    """Elements of a page in page order, and its text runs with the element that holds each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("page", -1, [])]
        self.runs: list[tuple[int, str]] = []
        self.open, self.unseen = [0], 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag not in INLINE:
                self.runs.append((-1, " "))
            return
        if tag not in INLINE:
            self._end_implied({"p"} if tag not in ENDS else ENDS[tag])
            self.runs.append((-1, " "))
            if tag == "body":
                self.unseen = 0
        self.unseen += tag in UNSEEN
        if tag not in INLINE or tag == "a":
            self.elements.append(Element(tag, self.open[-1], attrs))
            self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _end_implied(self, tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]].tag
            if tag in tags:
                self._close_to(depth)
                return
            if tag in BARRIERS:
                return

    def _close_to(self, depth: int) -> None:
        self.unseen -= sum(self.elements[i].tag in UNSEEN for i in self.open[depth:])
        self.unseen = max(0, self.unseen)
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or (tag in INLINE and tag != "a"):
            return
        if tag not in INLINE:
            self.runs.append((-1, " "))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[depth]].tag == tag:
                self._close_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        place = self.open[-1]
        self.runs.append((place, data))
        length = len(data.strip())
        element = self.elements[place]
        element.text += length
        if element.tag == "a":
            self.elements[element.parent].linked += length


def evidence(element: Element) -> list[str]:
    """What speaks for an element's label."""
    found = ["any", f"tag {element.tag}", *[f"name {name}" for name in element.names]]
    if element.text:
        found.append("long text" if element.text > 80 else "text" if element.text > 20 else "short text")
    if element.linked > element.text:
        found.append("mostly links")
    return found


class Model(NamedTuple):
    """Weight of each piece of evidence, and of each (parent is main, child is main) pair."""

    weights: dict[str, float]
    pairs: tuple[tuple[float, float], tuple[float, float]]


def _odds_after(pairs: tuple, odds: float, upward: bool) -> float:
    """Log odds that a neighbour with these log odds lends across an edge."""
    odds = min(30.0, max(-30.0, odds))
    (no_no, no_yes), (yes_no, yes_yes) = pairs
    if upward:
        return log(exp(yes_no) + exp(yes_yes + odds)) - log(exp(no_no) + exp(no_yes + odds))
    return log(exp(no_yes) + exp(yes_yes + odds)) - log(exp(no_no) + exp(yes_no + odds))


def message_passing(parents: list[int], scores: list[float], pairs: tuple) -> tuple[list[float], list[float], list[float]]:
    """Log odds of each node, the odds it sends up, and the odds its parent has without it.

    ``parents`` lists each node's parent before the node itself; the first node is the root.
    """
    upward, lent = list(scores), [0.0] * len(scores)
    for node in range(len(parents) - 1, 0, -1):
        lent[node] = _odds_after(pairs, upward[node], upward=True)
        upward[parents[node]] += lent[node]
    odds, without = list(upward), [0.0] * len(scores)
    for node in range(1, len(parents)):
        without[node] = odds[parents[node]] - lent[node]
        odds[node] = upward[node] + _odds_after(pairs, without[node], upward=False)
    return odds, upward, without


def _chance(odds: float) -> float:
    return 1 / (1 + exp(-min(30.0, max(-30.0, odds))))


@cache
def fit(pages: tuple[str, ...] = LABELLED_PAGES, rounds: int = 600, rate: float = 0.1, penalty: float = 0.02) -> Model:
    """Climb the likelihood of the labels; its gradient is observed minus expected counts."""
    examples = []
    for page in pages:
        elements = PageTree(page).elements
        labels = [0] * len(elements)
        for i, element in enumerate(elements[1:], 1):
            labels[i] = labels[element.parent] if element.mark is None else int(element.mark)
        examples.append(([e.parent for e in elements], [evidence(e) for e in elements], labels))
    weights: dict[str, float] = defaultdict(float)
    pairs = [[0.5, -0.5], [-0.5, 0.5]]
    for _ in range(rounds):
        slope: dict[str, float] = defaultdict(float)
        pair_slope = [[0.0, 0.0], [0.0, 0.0]]
        for parents, found, labels in examples:
            scores = [sum(weights[f] for f in own) for own in found]
            odds, upward, without = message_passing(parents, scores, tuple(map(tuple, pairs)))
            for own, label, odd in zip(found, labels, odds, strict=True):
                gap = label - _chance(odd)
                for f in own:
                    slope[f] += gap
            for node in range(1, len(parents)):
                joint = [[exp(pairs[a][b] + a * min(30, without[node]) + b * min(30, upward[node])) for b in (0, 1)] for a in (0, 1)]
                total = sum(map(sum, joint))
                for a in (0, 1):
                    for b in (0, 1):
                        seen = (labels[parents[node]], labels[node]) == (a, b)
                        pair_slope[a][b] += seen - joint[a][b] / total
        for f, gap in slope.items():
            weights[f] += rate * (gap - penalty * weights[f])
        for a in (0, 1):
            for b in (0, 1):
                pairs[a][b] += rate / len(pages) * (pair_slope[a][b] - penalty * pairs[a][b])
    return Model(dict(weights), tuple(map(tuple, pairs)))


def main_text(html: str | None, model: Model) -> str:
    """Text of the elements that are more likely main text than not, blocks joined by one space."""
    if not html:
        return ""
    tree = PageTree(html)
    weights = model.weights
    scores = [sum(weights.get(f, 0.0) for f in evidence(e)) for e in tree.elements]
    odds, _, _ = message_passing([e.parent for e in tree.elements], scores, model.pairs)
    text = "".join(data for place, data in tree.runs if place < 0 or odds[_holder(tree.elements, place)] > 0)
    return " ".join(text.split())


def _holder(elements: list[Element], place: int) -> int:
    """A link inside a text follows the block around it."""
    while elements[place].tag == "a" and elements[elements[place].parent].text:
        place = elements[place].parent
    return place


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """Main text (``text``) of each page and its length in code points (``n_chars``).

    Returns ``page_id``, ``url``, ``text``, ``n_chars``; a null or empty page, and one without main text, has an
    empty text. Unclosed, crossed and unknown tags are accepted. Other columns are not used.
    """
    model = model or fit()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html, model) for html in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {ids}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages", "page_id", "url", "html"))
