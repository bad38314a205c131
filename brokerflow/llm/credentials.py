"""Secret scan that links the parts of multipart credentials.

Some strings give themselves away: assignments to a password-like name, access
key identifiers, long hexadecimal strings. They are always reported. Others mean
something only together: an account name, a random-looking string, an endpoint.
Those weak parts are reported only where their complement stands within
``reach`` characters:

- an identifier (``login``) or a random string (``blob``) needs a part of the other sort,
- an endpoint (``url``) needs one of each.

The parts of all texts form one table, and an interval join on text and
position finds the neighbours. Positions are dealt into bins of ``reach``
characters, so a text full of parts spreads over many keys, and the join only
asks whether a neighbour exists, so no pairs are made.

Null text counts as empty. Null ids and repeated rows are scanned like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerflow.llm import text_spans
from brokerflow.sources.store import TableStore

REACH = 200
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{16,}"
LOGIN = r"""(?i:client_?id|account_?id|access_?key_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+"""
BLOB = "[A-Za-z0-9+/_=-]{20,}"
URL = r"""[a-z]{2,10}://[^\x20\x09-\x0D"'<>]+"""
SURE = ("assign", "access", "hex")


def sure_spans(text: Column) -> Column:
    """Spans that are secrets by themselves, in order."""
    return F.sort_array(
        F.concat(
            text_spans.find(
                text, ASSIGN, "assign", 0,
                lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 12,
                text.rlike("(?i)password|passwd|secret|token|api_?key"),
            ),
            text_spans.find(text, ACCESS, "access", 1, lambda v: F.length(v) >= 18, text.contains("AKIA")),
            text_spans.find(text, HEX, "hex", 2, lambda v: v.isNotNull(), text.rlike(HEX)),
        )
    )


def weak_spans(text: Column) -> Column:
    """Spans that are part of a credential only beside their complement."""
    login = text.rlike("(?i)client_?id|account_?id|access_?key_?id|user_?name|login")
    named = login | text.contains("AKIA")
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Z]") & v.rlike("[a-z]")
    return F.concat(
        text_spans.find(text, LOGIN, "login", 3, lambda v: v.isNotNull(), login),
        text_spans.find(text, BLOB, "blob", 4, mixed, named),
        text_spans.find(text, URL, "url", 5, lambda v: v.isNotNull(), named & text.contains("://")),
    )


def linked_parts(scanned: DataFrame, reach: int = REACH) -> DataFrame:
    """``row`` and ``linked``: the weak spans of each row that stand beside their complement.

    ``scanned`` has a unique ``row`` and the arrays ``sure`` and ``weak``.
    """
    some = scanned.where(F.size("weak") > 0)
    parts = some.select("row", F.explode(F.concat("sure", "weak")).alias("span")).select("row", "span.*").drop("value")
    names, keys = F.col("kind").isin("access", "login"), F.col("kind").isin("assign", "hex", "blob")

    def beside(these: DataFrame, those: DataFrame) -> DataFrame:
        near = F.sequence(F.floor((F.col("start") - reach) / reach), F.floor((F.col("end") + reach) / reach))
        near = these.withColumn("bin", F.explode(near)).alias("a")
        over = F.sequence(F.floor(F.col("start") / reach), F.floor(F.col("end") / reach))
        over = those.select("row", "start", "end", F.explode(over).alias("bin")).alias("b")
        close = F.expr(f"a.row = b.row AND a.bin = b.bin AND b.start <= a.end + {reach} AND a.start <= b.end + {reach}")
        apart = F.expr("b.start >= a.end OR a.start >= b.end")
        return near.join(over, close & apart, "left_semi").drop("bin").distinct()

    found = (
        beside(parts.where("kind = 'login'"), parts.where(keys))
        .union(beside(parts.where("kind = 'blob'"), parts.where(names)))
        .union(beside(beside(parts.where("kind = 'url'"), parts.where(names)), parts.where(keys)))
    )
    span = F.struct("start", "rank", "end", "kind", F.lit(None).cast("string").alias("value"))
    return found.groupBy("row").agg(F.collect_list(span).alias("linked"))


def scan(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id``, ``sure`` spans and ``spans`` (the sure and the linked ones, sorted) of each text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    scanned = rows.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), sure_spans(F.col("text")).alias("sure"), weak_spans(F.col("text")).alias("weak")
    ).checkpoint()
    return _with_linked(scanned, reach).select("doc_id", "sure", "spans")


def _with_linked(scanned: DataFrame, reach: int) -> DataFrame:
    alone = scanned.where(F.size("weak") == 0).withColumn("spans", F.col("sure"))
    joined = scanned.where(F.size("weak") > 0).join(linked_parts(scanned, reach), "row", "left")
    spans = F.sort_array(F.concat("sure", F.coalesce("linked", text_spans.no_spans())))
    return alone.unionByName(joined.withColumn("spans", spans).drop("linked"))


def report(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Per document: counts of the sure kinds, a digest of their positions, and all spans."""
    return scan(docs, reach).select(
        "doc_id",
        *(text_spans.count(F.col("sure"), kind).alias(f"n_{kind}") for kind in SURE),
        F.sha2(text_spans.listed(F.col("sure")).cast("binary"), 256).alias("base_sha256"),
        text_spans.listed(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame, store: TableStore, reach: int = REACH) -> DataFrame:
    """``docs`` with every reported span replaced by ``[SECRET]`` and ``n_chars`` (if there) counted anew.

    Texts without secrets, null text included, come back as they were.
    """
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    scanned = store.stage(rows.select("*", sure_spans(text).alias("sure"), weak_spans(text).alias("weak")), "scanned")
    spans = _with_linked(scanned, reach)
    clean = text_spans.masked(F.col("doc.text"), F.col("spans"), lambda kind: F.lit("[SECRET]"))
    kept = F.when(F.size("spans") > 0, clean).otherwise(F.col("doc.text"))
    doc = F.col("doc").withField("text", kept)
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length(clean)).otherwise(F.col("doc.n_chars"))
        doc = doc.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return spans.select(doc.alias("doc")).select("doc.*")
