"""Main text of web pages by belief propagation over their element trees.

Each block element is a node of one of three kinds: the frame that holds the
page together, main text, or anything else.  Main text may hold other things,
but these hold no main text.  What an element looks like (tag, class words,
share of links, length) speaks for its kind within its parent's.  One pass from
the leaves to the root and one back give every node's exact probability; the
tables behind them are counted on labelled pages.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.sources.tables import read_table

# Elements that never hold visible text, that have no content, and that stand inside a line.
SILENT = frozenset("head title script style noscript template svg math iframe object select textarea button".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var".split())
# Elements that only cut the text of the element around them into pieces.
FLOW = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 tbody thead tfoot tr td th blockquote pre figcaption".split())
# What may stand in a page's head; anything else ends it, since its end tag may be left out.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Open elements that a new one of the second group ends.
_ENDS = {"p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                        "header hr main menu nav ol p pre section table ul".split()),
         "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
         "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
_SCOPES = frozenset("table ul ol dl article section div main body".split())


@dataclass
class Node:
    """A block element: what it looks like and where it stands.

    ``holder`` is the element whose text this one cuts into pieces, or itself; ``held``
    counts the characters a holder has in all its pieces and ``linked`` those in links.
    """

    parent: int
    tag: str
    marks: frozenset[str]
    holder: int
    label: str | None = None
    text: int = 0
    held: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """The block elements of a page in document order, and its text as pieces per node and line break."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "", frozenset(), 0)])
    pieces: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open: list[tuple[str, int]] = []  # tags and the nodes that their text belongs to
        self._silent = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head(inside=tag == "body")
        if tag in EMPTY:
            if tag in ("br", "hr"):  # a line break is white space, a rule ends the block
                self.pieces.append((self._node(), " ") if tag == "br" else (-1, ""))
            return
        for i in range(len(self._open) - 1, -1, -1):
            name = self._open[i][0]
            if tag in _ENDS.get(name, ()):
                self._close(i)
                break
            if name in _SCOPES:
                break
        node = self._node()
        # Silent elements and what they hold leave the line around them whole.
        if tag not in INLINE and tag not in SILENT and not self._silent:
            given = {k: v or "" for k, v in attrs}
            words = re.findall(r"[a-z]+", " ".join(given.get(k, "") for k in ("class", "id", "role")).lower())
            holder = self.nodes[node].holder if tag in FLOW else len(self.nodes)
            self.nodes.append(Node(node, tag, frozenset(words), holder, given.get("data-label")))
            node = len(self.nodes) - 1
            self.pieces.append((-1, ""))
        self._open.append((tag, node))
        self._silent += tag in SILENT
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                self._close(i)
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._silent:
            node, size = self._node(), len(data)
            self.pieces.append((node, data))
            self.nodes[node].text += size
            holder = self.nodes[self.nodes[node].holder]
            holder.held += size
            holder.linked += size if self._links else 0

    def _end_head(self, inside: bool = False) -> None:
        """Close a head that is the innermost open element, or with ``inside`` one with open elements in it too."""
        if self._open and self._open[-1][0] == "head":
            self._close(len(self._open) - 1)
        elif inside:
            self.handle_endtag("head")

    def _node(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _close(self, to: int) -> None:
        around = self._open[to - 1][1] if to else 0
        if self._node() != around:
            self.pieces.append((-1, ""))
        for tag, _ in self._open[to:]:
            self._silent -= tag in SILENT
            self._links -= tag == "a"
        del self._open[to:]


def parse_page(html: str) -> Page:
    """Read a page, however broken its markup."""
    page = Page()
    page.feed(html)
    page.close()
    return page


def _signs(node: Node, known: Container[str] | None = None) -> list[tuple[str, str]]:
    """What speaks for or against a node: its class words, and for a holder of text its tag and how much it holds.

    Words that aren't ``known`` count as none; a tag without words is a sign of its own.
    """
    words = [("word", w) for w in sorted(node.marks) if known is None or w in known]
    if node.tag in FLOW:
        return words
    share = "links" if node.linked > node.held / 2 else "text"
    size = sum(node.held > least for least in (0, 40, 150, 600))
    return [("tag" if words else "bare tag", node.tag), ("text", f"{share} {size}"), *words]


FRAME, OTHER, MAIN = range(3)
# What a node can be within its parent: (the parent's kind, its own).
PLACES = ((FRAME, FRAME), (FRAME, OTHER), (FRAME, MAIN), (OTHER, OTHER), (MAIN, MAIN), (MAIN, OTHER))


_WRAPPER = [("bare tag", "div"), ("text", "text 0")]
_SAME_KIND = [0.0 if parent == own else -1e300 for parent, own in PLACES]


@dataclass
class PageModel:
    """Log-probabilities per place: of each sign there, and of the place given the parent's kind.

    The latter differ between holders of text and the pieces that they are cut into.
    """

    signs: dict[tuple[str, str], tuple[float, ...]]
    places: dict[bool, tuple[float, ...]]

    def weights(self, nodes: list[Node]) -> list[list[float]]:
        """How well each node fits each place; a wrapper right inside another is of the same kind."""
        known = {word for kind, word in self.signs if kind == "word"}
        found = []
        for node in nodes:
            signs = _signs(node, known)
            if signs == _WRAPPER == _signs(nodes[node.parent], known):
                found.append(_SAME_KIND)
            else:
                found.append([sum(w) for w in zip(self.places[node.tag in FLOW], *[
                    self.signs[sign] for sign in signs if sign in self.signs])])
        return found

    def probabilities(self, nodes: list[Node]) -> list[float]:
        """Exact probability of every node to be main text, by one pass up the tree and one down.

        The root is always frame.
        """
        weight = self.weights(nodes)
        below = [[0.0, 0.0, 0.0] for _ in nodes]
        up = [(0.0, 0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (frame, other, main), w = below[i], weight[i]
            up[i] = (_log_sum(_log_sum(frame + w[0], other + w[1]), main + w[2]), other + w[3],
                     _log_sum(main + w[4], other + w[5]))
            parent = below[nodes[i].parent]
            for kind in (FRAME, OTHER, MAIN):
                parent[kind] += up[i][kind]
        belief = [(0.0, -1e300, -1e300)] * len(nodes)
        for i in range(1, len(nodes)):
            (frame, other, main), w = (a - b for a, b in zip(belief[nodes[i].parent], up[i])), weight[i]
            found = (below[i][FRAME] + frame + w[0],
                     below[i][OTHER] + _log_sum(_log_sum(frame + w[1], other + w[3]), main + w[5]),
                     below[i][MAIN] + _log_sum(frame + w[2], main + w[4]))
            total = _log_sum(_log_sum(found[0], found[1]), found[2])
            belief[i] = tuple(f - total for f in found)
        return [exp(b[MAIN]) for b in belief]


def _log_sum(a: float, b: float) -> float:
    return a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))


def train_page_model(pages: Iterable[str]) -> PageModel:
    """Count signs and places on labelled pages.

    In these, ``data-label="main"`` or ``"other"`` on an element labels it and what it
    holds, up to the next label inside; what stands outside of labels is frame.
    """
    signs, places = defaultdict(Counter), {False: Counter(), True: Counter()}
    for html in pages:
        nodes = parse_page(html).nodes
        kinds = [FRAME]
        for node in nodes[1:]:
            kinds.append(kinds[node.parent] if node.label is None else MAIN if node.label == "main" else OTHER)
            place = PLACES.index((kinds[node.parent], kinds[-1]))
            places[node.tag in FLOW][place] += 1
            for sign in _signs(node):
                signs[sign][place] += 1
    total = places[False]  # pieces bear no signs but words, which the labelled pages give them none of
    return PageModel(
        {sign: tuple(log((seen[i] + 0.2) / (total[i] + 0.4)) for i in range(len(PLACES))) for sign, seen in signs.items()},
        {piece: tuple(log((seen[i] + 0.5) / (sum(seen[j] for j, (kind, _) in enumerate(PLACES) if kind == parent) + 1.5))
                      for i, (parent, _) in enumerate(PLACES)) for piece, seen in places.items()})


# Layouts for the labelled pages: elements that hold main text, and kinds of other elements with their class words.
MAIN_ELEMENTS = ("article", "main", "section class=article", "div class=article", "div class=content", "div id=main",
                 "div class=post", "div class=entry", "div class=story", "div class=text", "div class=body",
                 "article", "article class=post", "main id=content", "div role=main", *["div", "section"] * 6)
OTHER_TEXTS = (*("footer", "aside", "header", "form") * 3, "div class=ad", "div class=ads", "div class=advert", "div class=advertisement",
               "div class=sponsor", "div class=promo", "div class=banner", "div class=cookie", "div class=consent",
               "div class=notice", "div class=popup", "div class=sidebar", "div class=footer", "div class=header",
               "section class=comments", "div class=comment", "div id=comments", "div class=newsletter",
               "div class=subscribe", "div class=related", "div class=disclaimer", "div class=copyright", "dialog",
               "div role=complementary", "div role=banner", "div role=contentinfo", "div class=alert", "div class=widget")
OTHER_LINKS = (*["nav"] * 4, "nav class=menu", "div class=nav", "div class=menu", "div class=navigation", "div class=breadcrumb",
               "div class=share", "div class=social", "div class=tags", "div class=pagination", "ul class=menu",
               "div role=navigation")


def labelled_pages(count: int = 1500, seed: int = 5) -> list[str]:
    """Made-up labelled pages in many layouts, the same in every run."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(["lorem"] * draw.randint(least, most))

    def element(kind: str, inner: str, label: str) -> str:
        tag, _, mark = kind.partition(" ")
        return f'<{tag} data-label="{label}" {mark}>{inner}</{tag}>'

    def other() -> str:
        if draw.random() < 0.4:
            links = draw.choice((f"<li><a>{words(1, 3)}</a></li>", f"<a>{words(1, 3)}</a> ")) * draw.randint(2, 8)
            return element(draw.choice(OTHER_LINKS), f"<ul>{links}</ul>" if links[1] == "l" else links, "other")
        text, head = words(3, 60), draw.choice(("h1", "h2", "h3", "h4", "blockquote", "pre", "table><tr><td"))
        return element(draw.choice(OTHER_TEXTS), draw.choice((text, f"<p>{text}</p>", f"<p>{text}</p>" * 3,
                                                              f"<div><p>{text}</p></div>", f"<div>{text}</div>",
                                                              f"<{head}>{words(1, 6)}</{head}><p>{text}</p>")), "other")

    def block() -> str:
        tag = draw.choice(("p",) * 12 + ("h2", "blockquote", "pre", "h3", "div", "div"))
        if draw.random() < 0.1:
            return "<ul>" + f"<li>{words(2, 20)}</li>" * draw.randint(2, 5) + "</ul>"
        if draw.random() < 0.05:
            return f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 9)}</td></tr></table>"
        return f"<{tag}>{words(1, 90)}</{tag}>"

    pages = []
    for _ in range(count):
        inside = [f"<h1>{words(2, 9)}</h1>", *(block() for _ in range(draw.randint(1, 12)))]
        for _ in range(draw.randint(0, 4)):
            inside.insert(draw.randint(1, len(inside)), other())
        main = element(draw.choice(MAIN_ELEMENTS), "".join(inside), "main")
        for _ in range(draw.choice((0, 0, 1, 2))):
            main = f"<div>{main}</div>"
        before, after = ("".join(other() for _ in range(draw.randint(1, 4))) for _ in range(2))
        page = f"<body>{before}{main}{after}</body>"
        if draw.random() < 0.1:  # the text stands in the body itself
            page = element("body", before + "".join(inside) + after, "main")
        pages.append(f"<html>{page}</html>")
    return pages


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model of the built-in labelled pages."""
    return train_page_model(labelled_pages())


def main_text(html: str | None, model: PageModel) -> str:
    """The main text of a page: its blocks in order, two line feeds between; empty if there is none."""
    if not html:
        return ""
    page = parse_page(html)
    likely = [p > 0.5 for p in model.probabilities(page.nodes)]
    blocks, line = [], []
    for node, text in [*page.pieces, (-1, "")]:
        if node >= 0:
            if likely[node]:
                line.append(text)
        elif line:
            block = " ".join("".join(line).split())
            if block:
                blocks.append(block)
            line = []
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None,
                 model: PageModel | None = None, name: str = "text") -> DataFrame:
    """``keep`` columns (all by default) and each page's main text; null and empty pages have an empty one."""
    model = model or default_model()
    kept = pages.select(*(pages.columns if keep is None else keep))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = pa.array([main_text(html.as_py(), model) for html in part.columns[-1]], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names=[*part.schema.names[:-1], name])

    return pages.select(*kept.columns, F.col(html_col).cast("string").alias("__html")).mapInArrow(
        extract, kept.schema.add(name, "string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    texts = extract_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
