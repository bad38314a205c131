"""Main text of web pages, by a style tree for each site.

The trees of all pages of a host are merged into one, in which a node stands for
one place of the shared template. How important a node is follows from two
things, each from 0 to 1:

- Its presentation. What the page says counts most: text in an article is
  important, text in a menu or an advert is not. Else text outside links counts,
  the more so the more the layout varies between pages (its entropy).
- Its content: 1 less the mean entropy of its texts over the pages. A text that
  stands on one page has entropy 0, one that stands on every page nearly 1.
  Repetition on a few pages proves little, so entropy is measured as if a site
  had ``FEW`` pages at least.

Nodes below ``LEAST`` are cut from every page. A page with an article or a main
element keeps only text inside these. Pages whose texts are all equal count once.

Only hashes of texts are shuffled. The nodes to cut are few and are joined to the
pages by host; Spark broadcasts them if they are small, else it splits hot hosts.

Null or empty pages give an empty text. A page without a host is judged alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from brokerflow.llm.html_blocks import MAIN, PLAIN, SIDE, Block, Pages
from brokerflow.sources.store import TableStore

LEAST = 0.5
FEW = 10
SEEN = "host string, page bigint, node bigint, main boolean, linked double, layout bigint, texts array<bigint>"


def host(url: Column) -> Column:
    """The host of an address in lower case, null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def importance(main: Column, linked: Column, layout: Column, content: Column) -> Column:
    """How much a node matters, from its share of linked text and the entropies of its layout and its texts."""
    presentation = F.when(main, 0.8 + 0.2 * layout).otherwise((1 - linked) * (1 + layout) / 2)
    return 0.55 * presentation + 0.45 * (1 - content)


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and node outside menus and the like: hashes of its texts, its layout and its share of linked text."""
    pages = Pages()
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"].to_pylist(), batch["html"]):
            nodes = defaultdict(list)
            for block in pages.blocks(page.as_py() or ""):
                if block.role != SIDE:
                    nodes[block.node, block.role == MAIN].append(block)
            texts = {key: [xxh3_64_intdigest(b.text) >> 1 for b in blocks] for key, blocks in nodes.items()}
            whole = xxh3_64_intdigest(repr(list(texts.values()))) >> 1
            for (node, main), blocks in nodes.items():
                share = sum(b.linked for b in blocks) / sum(len(b.text) for b in blocks)
                rows.append((host, whole, node, main, share, len(blocks), sorted(set(texts[node, main]))))
        kinds = pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64(), pa.int64(), pa.list_(pa.int64())
        names = ["host", "page", "node", "main", "linked", "layout", "texts"]
        columns = zip(*rows) if rows else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)


def unimportant_nodes(pages: DataFrame, least: float = LEAST) -> DataFrame:
    """``host`` and ``nodes``: the places of each site's template that hold no main text."""
    seen = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(_seen, SEEN)
    place = "host", "node", "main"
    layouts = F.array(F.struct(F.lit(False).alias("text"), F.col("layout").alias("value")))
    texts = F.transform("texts", lambda text: F.struct(F.lit(True).alias("text"), text.alias("value")))
    rows = seen.select(*place, "page", "linked", F.inline(F.concat(layouts, texts)))
    once = rows.groupBy(*place, "text", "value", "page").agg(F.max("linked").alias("linked"))
    counted = once.groupBy(*place, "text", "value").agg(F.count("*").alias("n"), F.sum("linked").alias("linked"))
    of_layouts = lambda value: F.sum(F.when(~F.col("text"), value))
    site = counted.groupBy(*place).agg(
        of_layouts(F.col("n")).alias("pages"),
        (of_layouts(F.col("n") * F.log("n")) / of_layouts(F.col("n"))).alias("layout"),
        (of_layouts(F.col("linked")) / of_layouts(F.col("n"))).alias("linked"),
        F.avg(F.when(F.col("text"), F.log("n"))).alias("content"),
    )
    most = F.log(F.greatest("pages", F.lit(FEW)))
    layout = (F.log("pages") - F.col("layout")) / most
    weight = importance(F.col("main"), F.col("linked"), layout, F.col("content") / most)
    # a node of one page is judged where the page is
    return site.where(F.col("pages") > 1).where(weight < least).groupBy("host").agg(F.collect_list("node").alias("nodes"))


def main_text(blocks: list[Block], cut: set[int], least: float = LEAST) -> str:
    """The text of a page without the nodes in ``cut`` and those that hardly hold anything but links."""
    if any(b.role == MAIN for b in blocks):
        return "\n".join(b.text for b in blocks if b.role == MAIN and b.node not in cut)
    words, links = defaultdict(int), defaultdict(int)
    for b in blocks:
        words[b.node] += len(b.text)
        links[b.node] += b.linked
    linked = {node for node, n in words.items() if 0.55 * (1 - links[node] / n) / 2 + 0.45 < least}
    return "\n".join(b.text for b in blocks if b.role == PLAIN and b.node not in cut and b.node not in linked)


def extract(pages: DataFrame, store: TableStore, least: float = LEAST) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page's main text, one block a line."""
    rows = pages.select("page_id", "url", host(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
    cut = store.stage(unimportant_nodes(rows, least), "unimportant-nodes")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Pages()
        for batch in batches:
            texts = [
                main_text(parser.blocks(page.as_py() or ""), set(nodes or ()), least)
                for page, nodes in zip(batch["html"], batch["nodes"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = rows.join(cut, "host", "left").select("page_id", "url", "html", "nodes").mapInArrow(read, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
