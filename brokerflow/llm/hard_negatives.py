"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

A row's score is its inner product with the anchor. An anchor's positives are
the closest rows of its own label. The negatives of a positive are the closest
rows of other labels that score no more than it does, but at least a given share.

Both searches are exact and share their lists. Anchors are clustered by angle.
For each cluster the candidates are sorted once by the highest score that a
member of the cluster could give them: their length times the cosine of their
angle to the cluster's centre, less the angle of its widest member. Every member
walks down that list and stops where no later candidate can enter its result.

Anchors and candidates are dealt into blocks of bounded size, and each pair of
blocks is worked on alone, so no task ever holds all of either. What each pair
finds is merged.

Rows with a null id, label or vector, an empty vector, or a component that is
null or not finite take no part. Of rows with one id, the one with the least
label and vector stays. Vectors of different lengths are never compared. Equal
scores go by the smaller id. An anchor without positives, or a positive without
negatives, has no rows in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384
MEMBERS = 64
STEP = 512
FOUND = "anchor_id bigint, positive_id bigint, positive_score double, found_id bigint, score double"


def clusters(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Members, centre and widest angle of groups of vectors that point in similar directions."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = vectors / np.where(lengths > 0, lengths, 1)
    centres = units[:: min(MEMBERS, len(units))]
    for _ in range(4):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    nearest = (units @ centres.T).argmax(axis=1)
    for i in np.unique(nearest):
        members = np.flatnonzero(nearest == i)
        yield members, centres[i], float(np.arccos(np.clip(units[members] @ centres[i], -1, 1)).max())


def _best(asked: np.ndarray, score: np.ndarray, row: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the first ``most`` of their question: higher scores first, then smaller ids."""
    order = np.lexsort((ids[row], -score, asked))
    asked = asked[order]
    first = np.searchsorted(asked, asked)
    return order[np.arange(len(order)) - first < most]


def search(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, items: np.ndarray, ids: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``most`` items of each question, as question, item and score.

    A question asks for the items closest to its vector with 100 times their score
    between ``low`` and ``high``. ``allowed(questions, items)`` tells which items count.
    """
    lengths = np.linalg.norm(items, axis=1)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for members, centre, widest in clusters(vectors):
        cosine = items @ centre / np.where(lengths > 0, lengths, 1)
        angle = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - widest, 0)
        # the small addition outweighs rounding
        bound = lengths * (np.cos(angle) + 1e-7)
        order = np.argsort(-bound, kind="stable")
        size, need = np.linalg.norm(vectors[members], axis=1), low[members].copy()
        asked, row, score = found[0]
        left = np.arange(len(members))
        for at in range(0, len(order), STEP):
            left = left[100 * size[left] * bound[order[at]] >= need[left]]
            if not len(left):
                break
            here = order[at : at + STEP]
            scores = vectors[members[left]] @ items[here].T
            fits = (100 * scores >= need[left, None]) & (100 * scores <= high[members[left], None])
            i, j = np.nonzero(fits & allowed(members[left], here))
            if not len(i):
                continue
            asked, row, score = np.append(asked, left[i]), np.append(row, here[j]), np.append(score, scores[i, j])
            best = _best(asked, score, row, ids, most)
            asked, row, score = asked[best], row[best], score[best]
            # a question with a full list only needs what can match its last entry
            full = np.flatnonzero(np.bincount(asked, minlength=len(members)) == most)
            last = np.searchsorted(asked, full, "right") - 1
            need[full] = np.maximum(need[full], 100 * score[last])
        found.append((members[asked], row, score))
    return tuple(map(np.concatenate, zip(*found)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_blocks(anchors: DataFrame, items: DataFrame, blocks: tuple[int, int], most: int, share: int) -> DataFrame:
    """The first ``most`` items of each anchor's positives, or its first positives where ``positives`` is null."""

    def meet(anchors: pa.Table, items: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
        if not len(anchors) or not len(items):
            return pa.schema(list(zip(names, kinds))).empty_table()
        asks = [(i, p["found_id"], p["score"]) for i, known in enumerate(anchors["positives"].to_pylist()) for p in known or [{"found_id": None, "score": np.inf}]]
        anchor, positive, scores = zip(*asks)
        anchor, high = np.array(anchor), np.array(scores, np.float64)
        first = np.isinf(high)
        low = np.where(first, -np.inf, share * np.where(first, 0, high))
        ids, labels = items["vec_id"].to_numpy(), items["label"].to_numpy()
        own_id, own_label = anchors["vec_id"].to_numpy()[anchor], anchors["label"].to_numpy()[anchor]

        def allowed(asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
            same = own_label[asked][:, None] == labels[rows]
            return np.where(first[asked][:, None], same & (own_id[asked][:, None] != ids[rows]), ~same)

        asked, row, score = search(_matrix(anchors["vector"])[anchor], low, 100 * high, allowed, _matrix(items["vector"]), ids, most)
        columns = own_id[asked], [positive[i] for i in asked.tolist()], high[asked], ids[row], score
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.size("vector").alias("size"), "a", "b"
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    anchors = anchors.withColumn("a", of(blocks[0])).withColumn("b", every(blocks[1])).select("*", key[0]).repartition(tasks, "size", "a", "b")
    items = items.withColumn("b", of(blocks[1])).withColumn("a", every(blocks[0])).select("*", key[0]).repartition(tasks, "size", "a", "b")
    found = anchors.groupBy("size", "a", "b").cogroup(items.groupBy("size", "a", "b")).applyInArrow(meet, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, block: int = BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that are anchors.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``. A negative's score lies
    between ``share`` percent of the positive's and the whole of it.
    """
    vector = F.col("vector").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & sound)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*").checkpoint()
    anchors, items = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    # new columns, as both sides of a cogroup may not come from the same ones
    items = items.toDF(*items.columns)
    n_anchors, n_items = rows.agg(F.count_if("is_anchor"), F.count("*")).first()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # at least one block of candidates for each task
    blocks = max(1, -(-n_anchors // block)), max(tasks, -(-n_items // block))
    unknown = F.lit(None).cast("array<struct<found_id: bigint, score: double>>")
    near = _search_blocks(anchors.withColumn("positives", unknown), items, blocks, positives, share)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    found = _search_blocks(anchors.join(near, "vec_id"), items, blocks, negatives, share)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
