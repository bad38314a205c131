"""Quality rules whose thresholds follow the corpus.

Every text is measured: words, characters in words, symbols, repeated lines and
words in repeated three-word windows. Two fixed rules hold for all texts: at
least ``MIN_WORDS`` words, and at most half of them in repeated windows. The
other limits are learnt. For each language and source, quantile sketches of the
measures are built over all its texts, and a text is rejected if a measure lies
several times the middle half's width outside that half.

Sketches merge. Groups with few texts use the sketch merged over the sources of
their language, and small languages the one merged over all texts. A hot source
is sketched in many tasks first and merged afterwards.

Null text has no words. Null languages and sources form groups of their own,
and null ids and repeated rows are judged like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerflow.sources.store import TableStore

MIN_WORDS = 50
MIN_GROUP = 200
REACH = 4.0
SPACE = r"[\x20\x09-\x0D]+"
# measures with learnt limits, and the least width that the middle half of a group counts as
SPREADS = {"word_length": 0.5, "symbols": 0.05, "dup_lines": 0.0875, "repeats": 0.075}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns of ``docs``) and the counts of its whole text."""
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    words = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
    )
    windows = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"), F.slice("words", 3, F.size("words")).alias("c"))
    hashed = words.select(
        "doc",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(
            F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w: F.xxhash64(w["a"], w["b"], w["c"])
        ).alias("windows"),
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = hashed.withColumn(
        "placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)
    )
    pairs = F.zip_with(
        "placed", F.slice("placed", 2, F.size("placed")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
    )
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(pairs), lambda i: F.array(i, i + 1, i + 2))))
    n_repeat = F.when(F.col("placed").isNull(), 0).otherwise(F.size(covered))
    return repeated.withColumn("n_repeat_words", n_repeat).select("doc", *(F.col(c).cast("bigint") for c in (*COUNTS, "n_lines")))


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
    }


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def limits(measured: DataFrame, reach: float = REACH, min_group: int = MIN_GROUP) -> DataFrame:
    """Lowest and highest accepted value of each measure per ``lang`` and ``source``."""
    sketches = [F.kll_sketch_agg_double(share).alias(name) for name, share in _shares().items()]
    by_source = measured.groupBy("doc.lang", "doc.source").agg(F.count("*").alias("n"), *sketches).checkpoint()

    def merged(*keys: str) -> DataFrame:
        together = [F.kll_merge_agg_double(name).alias(name) for name in SPREADS]
        return by_source.groupBy(*keys).agg(F.sum("n").alias("n"), *together)

    def ranges(sketched: DataFrame, level: str) -> DataFrame:
        fences = []
        for name, least in SPREADS.items():
            low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(rank)) for rank in (0.25, 0.75))
            width = F.greatest(high - low, F.lit(least)) * reach
            fences.append(F.struct((low - width).alias("low"), (high + width).alias("high")).alias(name))
        keys = [c for c in ("lang", "source") if c in sketched.columns]
        return sketched.select(*keys, F.struct("n", *fences).alias(level))

    groups = ranges(by_source, "own").alias("g")
    languages = ranges(merged("lang"), "wide").alias("l")
    joined = groups.join(languages, F.expr("g.lang <=> l.lang"))
    everything = ranges(merged(), "all").select("all").scalar()
    chosen = F.when(F.col("own.n") >= min_group, F.col("own")).when(F.col("wide.n") >= min_group, F.col("wide"))
    chosen = chosen.otherwise(everything)
    return joined.select("g.lang", "g.source", chosen.alias("limits"))


def judge(measured: DataFrame, reach: float = REACH, min_group: int = MIN_GROUP) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    inside = F.lit(True)
    for name, share in _shares().items():
        inside = inside & share.between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high"))
    found = limits(measured, reach, min_group).alias("t")
    joined = measured.join(found, F.expr("doc.lang <=> t.lang AND doc.source <=> t.source"), "left")
    verdict = joined.withColumn("base_failed", base_failed())
    return verdict.withColumn("kept", ~F.col("base_failed") & inside).drop("lang", "source", "limits")


def report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of each document."""
    slim = docs.select("doc_id", "text", "lang", "source")
    measured = measure(slim).withColumn("doc", F.col("doc").dropFields("text")).checkpoint()
    return judge(measured).select(F.col("doc.doc_id").cast("bigint").alias("doc_id"), *COUNTS, "base_failed", "kept")


def keep_good(docs: DataFrame, store: TableStore) -> DataFrame:
    """The accepted ``docs``, in unchanged columns; measured texts are staged in ``store``."""
    return judge(store.stage(measure(docs), "measured")).where("kept").select("doc.*")
