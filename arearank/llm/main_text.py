"""Main text of web pages by minimum-cut labelling of their blocks.

A page is read as blocks of text. For each block, the names of its elements and a classifier
say what it costs to keep or to drop it; blocks next to each other and blocks of the same
element cost something if they part. The cheapest labelling is a minimum cut between content
and boilerplate. These costs are bounded, so that the others together can overrule one, but for
one case: if a page names its content, what it names as boilerplate always goes.
The classifier learns from blocks whose elements name their role, on a bounded sample of pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.arrow import map_columns
from arearank.llm.min_cut import cheapest_labels

SAMPLE_PAGES = 256

#: Elements whose text is not part of the page's text at all.
SILENT = frozenset(
    "head script style noscript template svg iframe object canvas textarea select button annotation"
    " annotation-xml".split()
)
#: Formulas; an annotation repeats one in another notation.
MATH = frozenset(
    "math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom"
    " mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none"
    " semantics".split()
)
#: Elements within a block; all others end the block around them.
INLINE = MATH | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph, as they can't be inside one.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section"
    " table ul".split()
)
CONTENT = frozenset(["article", "main"])
BOILERPLATE = frozenset("nav header footer aside form menu dialog".split())
#: Elements that never hold a page's main text, not even in an article of their own.
APART = frozenset("nav footer aside menu dialog".split())
#: Words in class, id and role that name the role of an element.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice"
    " notices pagination popup promo related replies respond search share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that begin so, like "has-sidebar", tell what an element holds, not what it is.
LAYOUT = frozenset("has with no without".split())

#: Costs in hundredths of a natural logarithm.
NAMED = 650
EXCLUDED = 1_000_000
CLASSIFIED = 600
NEXT_TO = 40
SAME_ELEMENT = 60


@dataclass
class Block:
    """``role`` is True for named content, False for named boilerplate, else None; ``named`` is
    the innermost element that names it."""

    element: int
    tag: str
    role: bool | None
    named: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def features(self) -> list[str]:
        size = len(self.text)
        return [
            f"tag {self.tag}",
            f"size {min(size, 1 << 12).bit_length()}",
            f"linked {4 * self.linked // max(size, 1)}",
            f"sentence {self.text[-1:] in '.!?…'}",
        ]


class BlockReader(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, role, whether their text is silent, which element names the role,
        #: and the place in this list of the innermost one that is no inline element.
        self.open: list[tuple[str, bool | None, bool, int, int]] = []
        self.tags: Counter[str] = Counter()
        self.elements = 0
        self.parents = [0]
        self.links = 0
        self.blocks: list[Block] = []
        self.current: Block | None = None

    def _named_role(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """The role that the element itself names, if any."""
        names: set[str] = set()
        for name in (n for k, v in attrs if k in ("class", "id", "role") for n in (v or "").split()):
            words = [w.lower() for w in NAME.findall(name)]
            if not (words and words[0] in LAYOUT):
                names.update(words)
        if tag in CONTENT:
            apart = any(self.tags[t] for t in APART)
            return not (apart or tag == "article" and names & {"comment", "comments"})
        in_content = bool(self.open and self.open[-1][1])
        if in_content:
            names.discard("header")
        if tag not in ("html", "body") and names & BOILERPLATE_WORDS:
            return False
        return False if tag in BOILERPLATE and not (tag == "header" and in_content) else None

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_PARAGRAPH and self.tags["p"]:
            self._close("p")
        if tag == "br" and self.current:
            self.current.parts.append(" ")
        if tag not in INLINE:
            self.current = None
        if tag in VOID:
            return
        silent = tag in SILENT or bool(self.open and self.open[-1][2])
        self.elements += 1
        role, named = self._named_role(tag, attrs), self.elements
        if role is None and self.open:
            _, role, _, named, _ = self.open[-1]
        block = len(self.open) if tag not in INLINE else self.open[-1][4] if self.open else -1
        self.open.append((tag, role, silent, named, block))
        self.tags[tag] += 1
        self.parents.append(self.elements)
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in MATH:
            self._close(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.current = None
        if self.tags[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        while True:
            closed = self.open.pop()[0]
            self.parents.pop()
            self.tags[closed] -= 1
            self.links -= closed == "a"
            if closed not in INLINE:
                self.current = None
            if closed == tag:
                return

    def handle_data(self, data):
        _, role, silent, named, depth = self.open[-1] if self.open else ("", None, False, 0, -1)
        if silent:
            return
        if self.current is None or self.current.role != role:
            name = self.open[depth][0] if depth >= 0 else ""
            self.current = Block(self.parents[max(depth, 0)], name, role, named)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if self.links:
            self.current.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order, their white space turned into single spaces."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    for block in reader.blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in reader.blocks if b.text]


def label_blocks(blocks: list[Block], weights: dict[str, float]) -> list[bool]:
    """Which blocks are content; ``weights`` are the features' log-odds for it.

    On a page without named content, an element named as boilerplate may be what holds the
    main text. The more of the page's text it holds, the less its name counts."""
    held: Counter[int] = Counter()
    has_content = any(b.role for b in blocks)
    if not has_content:
        for block in blocks:
            held[block.named] += len(block.text)
    total = max(sum(held.values()), 1)
    keep, drop = [], []
    for block in blocks:
        odds = round(100 * sum(weights.get(f, 0.0) for f in block.features()))
        odds = max(-CLASSIFIED, min(CLASSIFIED, odds))
        if block.role is not None:
            against = EXCLUDED if has_content else NAMED * (total - held[block.named]) // total
            odds += NAMED if block.role else -against
        keep.append(max(-odds, 0))
        drop.append(max(odds, 0))
    links = [(k, k + 1, NEXT_TO) for k in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if block.element in last:
            links.append((last[block.element], k, SAME_ELEMENT))
        last[block.element] = k
    return cheapest_labels(keep, drop, links)


def learn_weights(pages: DataFrame, id_col: str, html_col: str, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Log-odds of content for each feature, from the blocks with a named role on at most
    ``sample`` pages, spread by a hash of their ids. Each page counts once for a feature."""
    spread = F.pmod(F.xxhash64(id_col), F.lit(sample))
    chosen = pages.groupBy(spread.alias("bucket")).agg(F.min_by(id_col, F.xxhash64(F.lit(1), id_col)).alias("id"))
    ids = [r.id for r in chosen.collect()]

    def task():
        def step(columns):
            blocks = [[b for b in read_blocks(h or "") if b.role is not None] for h in columns[0]]
            return {
                role: [sorted({f for b in page if b.role is (role == "content") for f in b.features()}) for page in blocks]
                for role in ("content", "boilerplate")
            }

        return step

    rows = map_columns(
        pages.where(F.col(id_col).isin(ids)).select(html_col), "content array<string>, boilerplate array<string>", task
    )
    counts = {
        role: Counter({r.f: r["count"] for r in rows.select(F.explode(role).alias("f")).groupBy("f").count().collect()})
        for role in ("content", "boilerplate")
    }
    features = set(counts["content"]) | set(counts["boilerplate"])
    total = {role: sum(c.values()) + len(features) for role, c in counts.items()}
    return {
        f: math.log((counts["content"][f] + 1) / total["content"]) - math.log((counts["boilerplate"][f] + 1) / total["boilerplate"])
        for f in features
    }


def extract_main_text(
    pages: DataFrame, weights: dict[str, float], id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """``(id, text)`` for every row: its content blocks, each on a line. Null or empty HTML,
    and pages without content, give empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def text(html: str | None) -> str:
        blocks = read_blocks(html or "")
        return "\n".join(b.text for b, kept in zip(blocks, label_blocks(blocks, shared.value)) if kept)

    def task():
        return lambda columns: {id_col: columns[0], "text": list(map(text, columns[1]))}

    id_type = pages.schema[id_col].dataType.simpleString()
    return map_columns(pages.select(id_col, html_col), f"`{id_col}` {id_type}, text string", task)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").withColumn("page", F.struct("page_id", "url"))
    found = extract_main_text(pages, learn_weights(pages, "page_id", "html"), id_col="page")
    return found.select("page.*", "text", F.length("text").cast("long").alias("n_chars"))
