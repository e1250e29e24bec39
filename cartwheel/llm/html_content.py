"""Main text of web pages by belief propagation on the element tree.

Every block of a page is a node that is either content or not.  What a node
looks like (tag, class names, length, share of links) speaks for one or the
other, and a child tends to be what its parent is, unless it is a part of the kind that interrupts
articles, such as a menu or an advert.  On a tree the sum-product
algorithm is exact: one pass from the leaves up and one back down give the
probability of content for each node, given the whole page.
What lies inside a menu, form or comment has potentials of its own: it is hardly ever content unless the whole part is.

The potentials are counts over labelled pages.  Pages that mark their article
label themselves; a few hand-labelled pages cover parts that such pages may lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most pages of the table that the potentials are learned from.
MOST_LABELLED_PAGES = 2000

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var"}
#: A formula is a part of its sentence.
INLINE |= {"math", "annotation", "annotation-xml", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mlabeledtr", "mmultiscripts",
           "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup",
           "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "none", "semantics"}
UNSEEN = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "canvas", "select",
          "textarea", "button", "datalist"}
#: Elements that end an open element of the first name when they begin.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "tbody", "thead", "div", "section", "article"}
#: Nodes that are a menu, form, comment or the like, nodes anywhere inside one, and all others.
KINDS = ("aside", "inside", "plain")
MAIN_TAGS = {"article", "main"}
#: Elements and class names that never belong to an article, for labelling pages.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "cookie", "cookies", "disclaimer", "footer", "form", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "pagination", "popup", "promo", "related", "reply", "replies", "search", "share", "sharing",
               "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

#: Pages made up and labelled by hand: the elements marked data-main hold the content.
SAMPLE_PAGES = [
    '<body><header><h1>Site</h1></header><div class="cookie-notice"><p>We use cookies.</p></div><div class="content" data-main><h1>Title'
    '</h1><p>{text}</p><p>A short one.</p><p>{text}</p><p>One more short line.</p><ul><li>{text}</li></ul></div><aside class="sidebar"><p>{text}</p></aside><footer>End</footer></body>',
    '<body><div class="menu"><ul><li><a>Home</a></li><li><a>News</a></li></ul></div><div class="post" data-main><h2>Title</h2><p>{text}</p><p>Yes.</p>'
    '<blockquote>{text}</blockquote></div><div class="comments"><div class="comment"><p>{text}</p></div></div><div class="footer">End</div>'
    '</body>',
    '<body><nav><a>Home</a></nav><main data-main><p>{text}</p><p>In brief.</p><table><tr><td>12</td><td>15</td></tr></table><p>{text}</p></main><form><p>'
    'Sign up</p></form><div class="advert"><p>{text}</p></div></body>',
]
SAMPLE_TEXT = "A sentence of the kind that an article is made of, with a few clauses and a full stop at the end. " * 3
SAMPLE_WEIGHT = 50


#: A comment, a tag with its attributes, or another declaration.  An unclosed tag ends at the next one, so broken pages take linear time.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([A-Za-z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|[!?/][^>]*>?)""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|data-main)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "title", "textarea", "noscript", "iframe")}


class PageTree:
    """Block elements and text blocks of a page, parents before children.

    ``parents``, ``features`` and ``kinds`` describe the nodes; ``blocks`` maps a text node to
    its text; ``marked`` says whether the page's own marks call a node content.
    """

    def __init__(self, html: str):
        self.parents, self.features, self.blocks, self.marked, self.kinds = [-1], [("tag page",)], {}, [False], ["plain"]
        self.open_names = Counter()
        self.open = [("", 0, False)]  # element name, its block node, whether it lies in something never shown
        self.barred = [False]
        self.pieces, self.linked, self.links = [], 0, 0
        self.has_main = False
        at = 0
        while markup := MARKUP.search(html, at):
            if markup.start() > at:
                self._text(html[at:markup.start()])
            at = markup.end()
            if not markup[2]:
                continue
            tag = markup[2].lower()
            if markup[1]:
                self._end_tag(tag)
                continue
            self._start_tag(tag, markup[3])
            if tag in RAW:  # what follows is not markup until the element ends
                end = RAW[tag].search(html, at)
                at = end.start() if end else len(html)
        self._text(html[at:])
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            node = self.open[-1][1]
            size = min(9, len(text).bit_length())
            link = 0 if not self.linked else 1 if self.linked * 2 < len(text) else 2
            self._node(node, (f"text {size} links {link}",), self.marked[node], self.barred[node])
            self.blocks[len(self.parents) - 1] = text
        self.pieces, self.linked = [], 0

    def _node(self, parent: int, features: tuple, marked: bool, barred: bool, aside: bool = False) -> None:
        self.kinds.append("aside" if aside else "inside" if self.barred[parent] else "plain")
        self.parents.append(parent)
        self.features.append(features)
        self.marked.append(marked)
        self.barred.append(barred)

    def _end(self, depth: int) -> None:
        """Close all open elements from ``depth`` on."""
        if any(name not in INLINE for name, *_ in self.open[depth:]):
            self._flush()
        self.links -= sum(name == "a" for name, *_ in self.open[depth:])
        self.open_names.subtract(name for name, *_ in self.open[depth:])
        del self.open[depth:]

    def _start_tag(self, tag: str, attributes: str) -> None:
        _, parent, hidden = self.open[-1]
        if tag in VOID:
            if tag in ("br", "img", "wbr"):
                self.pieces.append(" ")
            elif tag == "hr":
                self._flush()
            return
        if tag in INLINE:
            self.links += tag == "a"
            self._push(tag, parent, hidden)
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name == "p" or name in ENDS.get(tag, ()):
                self._end(depth)
                break
            if name not in INLINE and name not in ("h1", "h2", "h3", "h4", "h5", "h6"):
                break
        self._flush()
        _, parent, hidden = self.open[-1]
        found = ATTRIBUTE.findall(attributes) if attributes else []
        names = {name for _, value in found for name in re.findall("[a-z]+", value.lower())}
        main = tag in MAIN_TAGS or any(name == "data-main" for name, _ in found)
        self.has_main |= main
        aside = tag in ASIDE_TAGS or bool(names & ASIDE_NAMES)
        barred = self.barred[parent] or aside
        self._node(parent, (f"tag {tag}", *(f"name {n}" for n in sorted(names))), (self.marked[parent] or main) and not barred, barred,
                   aside)
        self._push(tag, len(self.parents) - 1, hidden or tag in UNSEEN)

    def _push(self, tag: str, node: int, hidden: bool) -> None:
        self.open.append((tag, node, hidden))
        self.open_names[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if not self.open_names[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name == tag:
                self._end(depth)
                return
            if tag in INLINE and name not in INLINE:
                return

    def _text(self, data: str) -> None:
        if data and not self.open[-1][2]:
            data = unescape(data)
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def count_potentials(tree: PageTree, counts: dict, weight: int = 1) -> None:
    """Add a labelled page: how often each feature, and each parent and child, go with content."""
    for node, features in enumerate(tree.features):
        label = int(tree.marked[node])
        for feature in features:
            counts.setdefault(feature, [0, 0])[label] += weight
        counts.setdefault("all", [0, 0])[label] += weight
        if node:
            above = int(tree.marked[tree.parents[node]])
            counts.setdefault(f"{tree.kinds[node]} below {above}", [0, 0])[label] += weight


def content_probabilities(tree: PageTree, potentials: dict) -> list[float]:
    """Probability of content for every node, by sum-product message passing."""
    chances = {kind: (potentials[f"{kind} below 1"], potentials[f"{kind} below 0"]) for kind in KINDS}
    own = [math.exp(max(-25.0, min(25.0, sum(potentials.get(f, 0.0) for f in features)))) for features in tree.features]
    # Messages are odds of content to not content; up[i] is what node i tells its parent.
    inside, up = own[:], [1.0] * len(own)
    for node in range(len(own) - 1, 0, -1):
        odds, (stay, enter) = inside[node], chances[tree.kinds[node]]
        up[node] = (stay * odds + 1 - stay) / (enter * odds + 1 - enter)
        parent = tree.parents[node]
        inside[parent] = max(1e-80, min(1e80, inside[parent] * up[node]))
    belief = inside[:]
    for node in range(1, len(own)):
        around, (stay, enter) = belief[tree.parents[node]] / up[node], chances[tree.kinds[node]]
        down = (around * stay + enter) / (around * (1 - stay) + 1 - enter)
        belief[node] = max(1e-80, min(1e80, inside[node] * down))
    return [odds / (1 + odds) for odds in belief]


def _count(batches):
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for html in batch.column(0):
            tree = PageTree(html.as_py() or "")
            if tree.has_main:
                count_potentials(tree, counts)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([x[0] for x in counts.values()], pa.int64()),
                                      pa.array([x[1] for x in counts.values()], pa.int64())], ["feature", "other", "content"])


def learn_potentials(pages: DataFrame, most_pages: int = MOST_LABELLED_PAGES) -> dict:
    """Potentials from at most ``most_pages`` self-labelled pages and the hand-labelled ones.

    Features are log-odds against the average node; ``<kind> below 0`` and
    ``<kind> below 1`` are the probabilities of content under either parent.
    """
    sample = (pages.where(F.contains("html", F.lit("<article")) | F.contains("html", F.lit("<main"))).select("page_id")
              .distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages))
    # At most most_pages ids, so this side is safe to broadcast.
    labelled = pages.join(F.broadcast(sample), "page_id").select("html")
    rows = (labelled.mapInArrow(_count, "feature string, other bigint, content bigint").groupBy("feature")
            .agg(F.sum("other").alias("other"), F.sum("content").alias("content")).where(F.col("other") + F.col("content") >= 3))
    counts = {feature: [other, content] for feature, other, content in rows.collect()}
    for page in SAMPLE_PAGES:
        count_potentials(PageTree(page.format(text=SAMPLE_TEXT)), counts, SAMPLE_WEIGHT)
    for name in ASIDE_NAMES:
        counts.setdefault(f"name {name}", [0, 0])[0] += SAMPLE_WEIGHT
    for tag in ASIDE_TAGS:
        counts.setdefault(f"tag {tag}", [0, 0])[0] += SAMPLE_WEIGHT
    for tag in MAIN_TAGS:
        counts.setdefault(f"tag {tag}", [0, 0])[1] += SAMPLE_WEIGHT
    other, content = counts["all"]
    potentials = {f: math.log((c + 0.5) / (content + 1)) - math.log((o + 0.5) / (other + 1)) for f, (o, c) in counts.items()}
    for above in [f"{kind} below {label}" for kind in KINDS for label in (0, 1)]:
        o, c = counts.get(above, (0, 0))
        potentials[above] = (c + 0.5) / (o + c + 1)
    # No labelled page has content inside a menu or form.  An article whose wrapper is only named like one holds together all the same.
    potentials["inside below 1"] = potentials["plain below 1"]
    return potentials


def main_text(html: str | None, potentials: dict) -> str:
    """The content blocks of a page in page order, one on each line."""
    tree = PageTree(html or "")
    chances = content_probabilities(tree, potentials)
    return "\n".join(text for node, text in tree.blocks.items() if chances[node] >= 0.5)


def _extract(potentials):
    def extract(batches):
        known = potentials.value
        for batch in batches:
            texts = [main_text(html.as_py(), known) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    return extract


def extract_main_text(pages: DataFrame, potentials: dict | None = None) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``; other columns are ignored).

    White space inside a block becomes one space; blocks are joined by line
    breaks.  Null and empty pages, and pages without content, have an empty text.
    """
    known = pages.sparkSession.sparkContext.broadcast(potentials or learn_potentials(pages))
    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(
        _extract(known), "page_id bigint, url string, text string")
