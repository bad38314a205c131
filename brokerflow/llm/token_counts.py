"""Token counts of whole texts without materialising token ids.

A text's count is the sum, over its distinct words, of how often a word occurs
times how many pieces it has. The pieces of each distinct word of the corpus are
counted once, in a table. Up to ``COMMON`` of the most frequent words go to every worker,
where they settle most of each text. Only the other words are shuffled, with
their frequencies, to be joined to the table and summed by document.

Null text counts as empty (0 bytes, 0 tokens). Null ids, repeated rows and
further columns are passed over: one result row per input row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerflow.llm.word_pieces import word_pieces

COMMON = 1 << 17


def piece_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``word``, its number of ``pieces`` and how often it occurs (``n``), for each distinct word of all texts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_pieces(tokenizer)
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                found.update(encoder.words(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_pieces(tokenizer)
        for batch in batches:
            known = encoder.pieces()
            pieces = [len(known[word]) // 4 for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(pieces, pa.int64()), batch["n"]], names=["word", "pieces", "n"])

    words = docs.select(F.col("text").cast("string")).mapInArrow(split, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).mapInArrow(count, "word string, pieces bigint, n bigint")


def frequent_words(table: DataFrame, most: int) -> dict[str, int]:
    """Pieces of the most frequent words, at most ``most`` of them.

    Words are chosen by levels of frequency, so that only the chosen ones leave their tasks.
    """
    # an eighth of a doubling apart, so there are few levels however large the counts
    level = F.floor(8 * F.log2("n"))
    least, total = None, 0
    for found, n in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += n
        if total > most:
            break
        least = found
    chosen = table.where(F.lit(False) if least is None else level >= least).select("word", "pieces")
    return {word: pieces for word, pieces in chosen.collect()}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, common: int = COMMON) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens."""
    table = piece_counts(docs, tokenizer).checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(table, common))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = word_pieces(tokenizer), shared.value
        kind = pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())]))
        for batch in batches:
            sizes, totals, others = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                frequency = Counter(encoder.words(text))
                sizes.append(len(text.encode()))
                totals.append(sum(n * known.get(word, 0) for word, n in frequency.items()))
                others.append([{"word": word, "times": n} for word, n in frequency.items() if word not in known])
            columns = [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(others, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_bytes", "settled", "others"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counted = rows.mapInArrow(settle, "row bigint, doc_id bigint, n_bytes bigint, settled bigint, others array<struct<word: string, times: bigint>>")
    counted = counted.checkpoint()
    key = "row", "doc_id", "n_bytes", "settled"
    whole = counted.where(F.size("others") == 0).select(*key, F.lit(0).cast("bigint").alias("rest"))
    parts = counted.select(*key, F.inline("others")).join(table.select("word", "pieces"), "word")
    rest = parts.groupBy(*key).agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    total = (F.col("settled") + F.col("rest")).alias("n_tokens")
    return whole.unionByName(rest).select("doc_id", "n_bytes", total).withColumn("over_limit", F.col("n_tokens") > limit)
