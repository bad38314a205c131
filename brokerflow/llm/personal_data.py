"""Finds personal data: strict patterns, and a boosted classifier over loose candidates.

Mail addresses, network addresses, payment cards and phone numbers that pass
their checks are always reported. Generators with high recall propose further
spans, which may overlap: anything around an at sign and any run of seven or
more digits with separators. Gradient-boosted trees score each proposal by its
format and by what stands around it, and those above a calibrated threshold
are added unless they overlap a reported span.

The trees learn from labelled texts, by default those of ``personal_examples``,
and only from proposals there that no strict pattern confirms, as these are what
they judge. They are fitted on at most ``max_examples`` proposals (in order of a
hash). The threshold is the lowest score at which proposals held out from the
fit reach ``precision``. Where no such score exists nothing is added.

Null text counts as empty. Null ids and repeated rows are scanned like others.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerflow.llm import text_spans
from brokerflow.llm.personal_examples import labelled_texts

MAX_EXAMPLES = 20_000
PRECISION = 0.99
AROUND = 24
# Each pattern starts at the head of its run of characters or where the last match ended, which finds the
# same matches as a free start without trying every character of a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTES = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
NEAR_AT = r"[^\x20\x09-\x0D@(\[]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[^\x20\x09-\x0D@]{3,255}"
DIGITS = r"[(+]?[0-9](?:[\x20().\/-]{0,2}[0-9]){6,24}+"
CUES = "(?i)tel|phone|call|fax|mobile|mail|contact|card|visa|account|address|iban"
OTHER_CUES = r"(?i)order|invoice|isbn|date|total|number|build|version|token|key|hash|\bid\b"
KINDS = ("email", "ip", "card", "phone")
FEATURES = ("chars", "digits", "separators", "groups", "at", "plus", "bracket", "dots", "luhn", "cue", "other_cue", "joined")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the card checksum."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.coalesce(F.substring(digits, i, F.lit(1)).try_cast("int"), F.lit(0)) * (F.lit(2) - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def strict_spans(text: Column) -> Column:
    """Spans that the strict patterns confirm, in order."""
    n = lambda v: F.length(_digits(v))
    digit = text.rlike("[0-9]")
    return F.sort_array(
        F.concat(
            text_spans.find(text, EMAIL, "email", 0, lambda v: v.isNotNull(), text.contains("@")),
            text_spans.find(text, IP, "ip", 1, lambda v: v.rlike(BYTES), digit),
            text_spans.find(text, CARD, "card", 2, lambda v: F.when(n(v).between(14, 19), luhn(v)).otherwise(False), digit),
            text_spans.find(text, PHONE, "phone", 3, lambda v: n(v).between(10, 15), text.contains("+")),
        )
    )


def proposals(text: Column) -> Column:
    """Loose candidates; they may overlap each other and the strict spans."""
    some = lambda v: v.isNotNull()
    return F.concat(
        text_spans.find(text, NEAR_AT, "address", 4, some, text.rlike(r"@|\(at\)|\[at\]")),
        text_spans.find(text, DIGITS, "number", 5, some, text.rlike("[0-9]")),
    )


def _with_overlap(strict: Column, loose: Column) -> Column:
    """Each proposal as ``span``, and as ``sure`` whether it overlaps a strict span.

    In order of start it does if an earlier strict span ends after its start, or a later one starts before its end.
    """
    far = 2**31 - 1

    def compared(spans: Column) -> Column:
        confirmed = lambda s, value, other: F.when(s["rank"] < len(KINDS), value).otherwise(other)
        ends = text_spans.running(F.transform(spans, lambda s: confirmed(s, s["end"], F.lit(0))), 0, F.greatest)
        starts = F.reverse(F.transform(spans, lambda s: confirmed(s, s["start"], F.lit(far))))
        starts = F.reverse(text_spans.running(starts, far, F.least))
        bounds = F.zip_with(ends, starts, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
        over = lambda s, b: (b["end"] > s["start"]) | (b["start"] < s["end"])
        return F.zip_with(spans, bounds, lambda s, b: F.struct(s.alias("span"), over(s, b).alias("sure")))

    return F.filter(text_spans.given(F.sort_array(F.concat(strict, loose)), compared), lambda c: c["span"]["rank"] >= len(KINDS))


def _scored_columns(text: Column) -> Column:
    """Each proposal with its features and whether a strict span confirms it."""

    def features(pieces: Column, c: Column) -> Column:
        s = c["span"]
        before = text_spans.between(pieces, F.greatest(s["start"] - AROUND, F.lit(0)), s["start"])
        after = text_spans.between(pieces, s["end"], s["end"] + 1)
        v = s["value"]
        flags = {
            "chars": F.length(v),
            "digits": F.length(_digits(v)),
            "separators": F.length(F.regexp_replace(v, r"[^\x20().\/-]+", "")),
            "groups": F.size(F.split(v, "[^0-9]+")),
            "at": v.rlike(r"@|\(at\)|\[at\]"),
            "plus": v.startswith("+"),
            "bracket": v.contains("("),
            "dots": F.length(F.regexp_replace(v, "[^.]+", "")),
            "luhn": luhn(v),
            "cue": before.rlike(CUES),
            "other_cue": before.rlike(OTHER_CUES),
            "joined": before.rlike("[0-9A-Za-z]$") | after.rlike("[0-9A-Za-z]"),
        }
        return F.struct(s.alias("span"), c["sure"].alias("sure"), *(flags[f].cast("double").alias(f) for f in FEATURES))

    proposed = _with_overlap(F.col("strict"), F.col("loose"))
    return text_spans.given(text_spans.pieces(text), lambda pieces: F.transform(proposed, lambda c: features(pieces, c)))


def _candidates(texts: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept`` of ``texts`` with the strict spans and the scored columns of all proposals."""
    found = texts.select("*", strict_spans(F.col("text")).alias("strict"), proposals(F.col("text")).alias("loose"))
    return found.select(*kept, "strict", _scored_columns(F.col("text")).alias("loose"))


def _unconfirmed(scanned: DataFrame, *kept: str) -> DataFrame:
    """A row with ``features`` for each proposal that overlaps no strict span."""
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    loose = scanned.select(*kept, F.explode("loose").alias("c")).select(*kept, "c.*").where("NOT sure")
    return vector.transform(loose).select(*kept, "span", "features")


def fit(labelled: DataFrame, max_examples: int, precision: float):
    """The fitted trees and the threshold from which they are trusted, or None if there is nothing to learn.

    ``labelled`` has ``text`` and ``label``: 1.0 if what is proposed in the text is personal data, else 0.0.
    """
    candidates = _unconfirmed(_candidates(labelled, "text", "label"), "text", "label")
    order = F.xxhash64("text", "span.start", "span.rank")
    examples = candidates.withColumn("order", order).orderBy("order").limit(max_examples).checkpoint()
    held_out = F.pmod("order", F.lit(4)) == 0
    training = examples.where(~held_out)
    if training.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=6, maxDepth=3, seed=1).fit(training)
    score = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    bins = model.transform(examples.where(held_out)).groupBy(score.alias("score")).agg(F.sum("label"), F.count("*")).collect()
    right = total = 0
    threshold = None
    for score, confirmed, n in sorted(bins, reverse=True):
        right, total = right + confirmed, total + n
        if right >= precision * total:
            threshold = score / 100
    return None if threshold is None else (model, threshold)


def scan(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, precision: float = PRECISION, labelled: DataFrame | None = None
) -> DataFrame:
    """``doc_id``, ``strict`` spans and ``spans`` (the strict and the learnt ones, sorted) of each text."""
    if labelled is None:
        labelled = docs.sparkSession.createDataFrame(labelled_texts(), "text string, label double")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    scanned = _candidates(rows, "doc_id", "row").checkpoint()
    fitted = fit(labelled, max_examples, precision)
    if fitted is None:
        return scanned.select("doc_id", "strict", F.col("strict").alias("spans"))
    model, threshold = fitted
    trusted = model.transform(_unconfirmed(scanned, "row")).where(vector_to_array("probability")[1] >= threshold)
    learnt = trusted.groupBy("row").agg(F.collect_list("span").alias("learnt"))
    spans = F.sort_array(F.concat("strict", F.coalesce("learnt", text_spans.no_spans())))
    return scanned.join(learnt, "row", "left").select("doc_id", "strict", spans.alias("spans"))


def report(docs: DataFrame, max_examples: int = MAX_EXAMPLES, precision: float = PRECISION) -> DataFrame:
    """Per document: counts of the strict kinds, a digest of their positions, and all spans."""
    return scan(docs, max_examples, precision).select(
        "doc_id",
        *(text_spans.count(F.col("strict"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(text_spans.listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
        text_spans.listed(F.col("spans")).alias("spans"),
    )
