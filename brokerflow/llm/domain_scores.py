"""Scores documents by cross-entropy difference.

Two models of the same kind, a target model of the texts one wants more of and
a background model of all texts, share one vocabulary: the pieces of a
tokenizer. Each document is scored by how many nats per token it costs under
either; the lower the target loss is against the background loss, the more the
document is like the target.

A token's probability mixes how often it follows the one before it with how
often it occurs at all. Every pair of tokens has a count of its own. The counts
are stored as a table that grows with the corpus. Up to ``COMMON_PAIRS`` of the
most frequent pairs are broadcast; where a text holds others, their share of its
losses is joined to it. Documents are dealt into two halves, and each is scored
with the counts of the other half, so no text is judged by a model that has seen
it.

Texts are encoded once for counting and again for scoring: keeping the ids of a
whole corpus in between takes more disk than the second encoding is worth.

Null text counts as empty; texts without tokens have null losses. Null ids and
repeated rows are scored like any others. Without target texts, the target model
is uniform.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from brokerflow.llm.word_pieces import word_pieces
from brokerflow.sources.store import new_store

PIECES = 49_408
COMMON_PAIRS = 1 << 20
PAIR_WEIGHT = 0.6
# a task sorts and sends its counts whenever it has met this many terms
BATCH_TERMS = 1 << 22
# a bitmap of this many bits (16 MiB, whatever the corpus) tells which texts cannot be targets
MARK_BITS = 27
MARK_ROW = 32_768


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Term of each pair of neighbouring tokens; terms below ``PIECES`` are single tokens."""
    return (ids[:-1].astype(np.int64) + 1) * PIECES + ids[1:]


def encode(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``texts`` with ``ids`` (little-endian, 16 bits each) in the place of ``text``."""
    kept = [StructField(field.name, field.dataType) for field in texts.schema if field.name != "text"]

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names = word_pieces(tokenizer), [field.name for field in kept]
        for batch in batches:
            found = pa.array([encoder.ids(text.as_py()).astype("<u2").tobytes() for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), found], names=[*names, "ids"])

    return texts.mapInArrow(ids, StructType([*kept]).add("ids", "binary"))


def count_terms(texts: DataFrame) -> DataFrame:
    """``term`` with its count in each half of all texts (``all0``, ``all1``) and of target texts.

    ``texts`` has ``ids``, ``half`` and ``target``. Terms are tokens and pairs of
    neighbouring tokens. Each task sums what it has met before it is shuffled.
    """

    def summed(met: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(met), return_counts=True)
        terms, rows = np.unique(keys >> 2, return_inverse=True)
        table = np.zeros((4, len(terms)), np.int64)
        table[keys & 3, rows] = counts
        names = ["term", "rest0", "rest1", "target0", "target1"]
        return pa.RecordBatch.from_arrays([pa.array(terms), *map(pa.array, table)], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for ids, half, target in zip(batch["ids"], batch["half"].to_pylist(), batch["target"].to_pylist()):
                ids = np.frombuffer(ids.as_py(), "<u2")
                # the lowest two bits tell the half and whether the text is a target
                met += [terms << 2 | (half + 2 * target) for terms in (ids.astype(np.int64), _pairs(ids))]
                size += 2 * len(ids)
                if size >= BATCH_TERMS:
                    yield summed(met)
                    met, size = [], 0
        if met:
            yield summed(met)

    counted = texts.select("ids", "half", "target").mapInArrow(
        count, "term bigint, rest0 bigint, rest1 bigint, target0 bigint, target1 bigint"
    )
    sums = {f"all{h}": F.sum(F.col(f"rest{h}") + F.col(f"target{h}")) for h in (0, 1)}
    sums |= {f"target{h}": F.sum(f"target{h}") for h in (0, 1)}
    return counted.groupBy("term").agg(*(total.alias(name) for name, total in sums.items()))


def common_terms(counts: DataFrame, most: int) -> tuple[Column, bool]:
    """Tells tokens and the most frequent pairs, up to ``most``, from other pairs; and whether there are others."""
    # an eighth of a doubling apart, so there are few levels however large the counts
    level = F.floor(8 * F.log2(F.col("all0") + F.col("all1"))).cast("int")
    levels = counts.where(F.col("term") >= PIECES).groupBy(level.alias("level")).count().collect()
    total, least = 0, None
    for found, n in sorted(levels, reverse=True):
        total += n
        if total > most:
            least = found + 1
            break
    return (F.lit(True) if least is None else (F.col("term") < PIECES) | (level >= least)), least is not None


def mark_targets(rows: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``rows`` with ``target``: 1 if ``target_ids`` holds their ``doc_id``, else 0.

    The hashes of all target ids form a bitmap of fixed size. Texts whose bit is
    not set stay where they were read; only the others are shuffled to be looked
    up by id.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARK_BITS))
    bitmap_row, bit = F.floor(place / MARK_ROW), place % MARK_ROW
    chosen = target_ids.select(F.col("doc_id").cast("bigint")).distinct()
    marks = chosen.groupBy(bitmap_row.alias("bitmap_row")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    sifted = rows.withColumn("bitmap_row", bitmap_row).join(F.broadcast(marks), "bitmap_row", "left")
    sifted = sifted.select(*rows.columns, possible.alias("possible"))
    looked_up = sifted.where("possible").join(chosen.withColumn("target", F.lit(1)), "doc_id", "left")
    others = sifted.where("NOT possible").select(*rows.columns, F.lit(0).alias("target"))
    return others.unionByName(looked_up.select(*rows.columns, F.coalesce("target", F.lit(0)).alias("target")))


class Model:
    """What each token costs under the counts of one half's texts."""

    def __init__(self, seen: np.ndarray):
        # after a token that was never seen, only how common the next one is counts
        self.pair_share = PAIR_WEIGHT * (seen > 0) / np.maximum(seen, 1)
        self.alone_share = 1 - PAIR_WEIGHT * (seen > 0)
        self.alone = (seen + 1.0) / (seen.sum(dtype=np.float64) + PIECES)

    def loss(self, ids: np.ndarray, counts: np.ndarray) -> float:
        """Mean nats per token of a text with the given ids and counts of its pairs."""
        chance, before = self.alone[ids], ids[:-1]
        chance[1:] *= self.alone_share[before]
        chance[1:] += counts * self.pair_share[before]
        return -float(np.log(chance).mean())

    def gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Nats that the counts of pairs take off the cost of their second tokens."""
        before, ids = pairs // PIECES - 1, pairs % PIECES
        return np.log1p(counts * self.pair_share[before] / (self.alone[ids] * self.alone_share[before]))


def score(docs: DataFrame, target_ids: DataFrame, tokenizer: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Losses of each of ``docs`` per token; ``target_ids`` names the documents of the target."""
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).select("doc_id", "text", half)
    store = new_store(docs.sparkSession, "domain-scores")
    counts = store.stage(count_terms(encode(mark_targets(rows, target_ids), tokenizer)), "counts")
    common, others = common_terms(counts, common_pairs)
    # at most one row per piece and common pair, whatever the corpus
    known = counts.where(common).orderBy("term").toArrow()
    terms = known["term"].to_numpy()
    tokens = int(np.searchsorted(terms, PIECES))
    seen = np.zeros((4, PIECES), np.float32)
    # the last column stands for pairs that are not among the common ones
    paired = np.zeros((4, len(terms) - tokens + 1), np.float32)
    for row, name in enumerate(("all0", "all1", "target0", "target1")):
        found = known[name].to_numpy()
        seen[row, terms[:tokens]] = found[:tokens]
        paired[row, :-1] = found[tokens:]
    models = docs.sparkSession.sparkContext.broadcast((seen, terms[tokens:], paired))

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, common, paired = models.value
        judges = [Model(row) for row in seen]
        ends = np.append(common, -1)
        for batch in batches:
            sizes, target, background, rest = [], [], [], []
            for ids, half in zip(batch["ids"], batch["half"].to_pylist()):
                ids = np.frombuffer(ids.as_py(), "<u2")
                pairs = _pairs(ids)
                at = np.searchsorted(common, pairs)
                missing = ends[at] != pairs
                at[missing] = len(common)
                sizes.append(len(ids))
                # a text is judged by the other half's counts
                for losses_of, row in ((target, 3 - half), (background, 1 - half)):
                    losses_of.append(judges[row].loss(ids, paired[row, at]) if len(ids) else None)
                rest.append(pairs[missing] if others else None)
            columns = [pa.array(sizes, pa.int64()), *(pa.array(c, pa.float64()) for c in (target, background))]
            columns = [batch["doc_id"], batch["half"], *columns, pa.array(rest, pa.list_(pa.int64()))]
            names = ["doc_id", "half", "n_tokens", "target_loss", "background_loss", "rest"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    scored = encode(rows, tokenizer).mapInArrow(
        losses, "doc_id bigint, half int, n_tokens bigint, target_loss double, background_loss double, rest array<bigint>"
    )
    if others:
        scored = store.stage(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
        scored = _with_gains(scored, _gains(counts.where(~common), seen))
    return scored.select(
        "doc_id", "n_tokens", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("loss_difference")
    )


def _gains(counts: DataFrame, seen: np.ndarray) -> DataFrame:
    """What each pair in ``counts`` takes off the losses of a text that holds it, by the text's half."""
    tokens = counts.sparkSession.sparkContext.broadcast(seen)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all0, all1, target0, target1 = map(Model, tokens.value)
        for batch in batches:
            pairs = batch["term"].to_numpy()
            for half, target, background in ((0, (target1, "target1"), (all1, "all1")), (1, (target0, "target0"), (all0, "all0"))):
                found = [pa.array(model.gain(pairs, batch[name].to_numpy())) for model, name in (target, background)]
                halves = pa.array(np.full(len(pairs), half, np.int32))
                yield pa.RecordBatch.from_arrays([batch["term"], halves, *found], names=["term", "half", "target", "background"])

    found = counts.mapInArrow(gains, "term bigint, half int, target double, background double")
    # pairs that the other half lacks change nothing
    return found.where("background > 0")


def _with_gains(scored: DataFrame, gains: DataFrame) -> DataFrame:
    """``scored`` with what the pairs in ``rest`` take off the losses."""
    held = scored.select("row", "half", F.explode("rest").alias("term")).join(gains, ["term", "half"])
    sums = held.groupBy("row").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
    lower = {f"{name}_loss": F.col(f"{name}_loss") - F.coalesce(name, F.lit(0.0)) / F.col("n_tokens") for name in ("target", "background")}
    return scored.join(sums, "row", "left").withColumns(lower)
