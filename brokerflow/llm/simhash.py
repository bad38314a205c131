"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's word shingles. Two documents are linked if their
fingerprints differ in at most ``distance`` bits, and linked documents form one
component.

Links are found with an inverted index on byte positions. At most ``distance``
of the eight bytes can differ between linked fingerprints, so at least
``8 - distance`` positions hold equal bytes. Equal fingerprints are merged
first. Each distinct one is then posted under the bytes at chosen triples of
positions; the triples are such that any four positions contain one, so
fingerprints with four equal bytes meet. Where two meet, their equal bytes are
tallied, and only those with the guaranteed number are compared bit by bit.

The members of a posting are compared with each other in one task, which returns
a spanning forest instead of all pairs. Beyond ``crowd`` members, each of them names all fingerprints within half
the distance of its own: two fingerprints are within the distance exactly if
they name a common one, so every name links its members to the smallest of
them. Work then grows with the number of members, not with its square.

Null text counts as empty. Texts without words have fingerprint zero and are
linked like any others. Null ids keep their rows; the smallest id of a
component is taken over the ids that are there, else null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerflow.sources.store import TableStore

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHINGLE = 4
DISTANCE = 4
CROWD = 20_000
SPREAD = 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of one whole text."""
    from xxhash import xxh64_intdigest

    words = WORDS.findall((text or "").translate(UPPER))
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(" ".join(words), 42)
    rows = zip(*(words[i:] for i in range(shingle)))
    hashes = np.fromiter((xxh64_intdigest(" ".join(row), 42) for row in rows), "<u8", len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for block in np.array_split(hashes.view(np.uint8).reshape(-1, 8), len(hashes) // 65_536 + 1):
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and the fingerprint of each text as a signed 64-bit ``bits``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id bigint, bits bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _triples() -> list[tuple[int, ...]]:
    """Triples of the eight byte positions of which any four positions contain one.

    The positions fall into three groups in a ring. A triple lies in one group,
    or has two positions in a group and one in the next.
    """
    groups = [0, 0, 0, 1, 1, 1, 2, 2]
    found = []
    for triple in combinations(range(8), 3):
        kinds = sorted(groups[i] for i in triple)
        if len(set(kinds)) == 1 or len(set(kinds)) == 2 and (set(kinds) - {kinds[1]}) == {(kinds[1] + 1) % 3}:
            found.append(triple)
    return found


def _forest(postings: DataFrame, distance: int) -> DataFrame:
    """Links that span the components inside each posting's ``members``."""

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for members in batch["members"]:
                left = np.sort(np.array(members.as_py(), np.int64))
                while len(left):
                    root, left = int(left[0]), left[1:]
                    reached = [root]
                    while reached and len(left):
                        changed = left ^ reached.pop()
                        near = (changed.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - distance
                        near[near] = np.bitwise_count(changed[near].view(np.uint64)) <= distance
                        found, left = left[near].tolist(), left[~near]
                        reached.extend(found)
                        links.update((root, bits) for bits in found)
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return postings.select("members").mapInArrow(span, "a bigint, b bigint")


def _stars(crowded: DataFrame, distance: int) -> DataFrame:
    """Links between ``crowded`` fingerprints that name a common one."""
    flips = [sum(1 << bit for bit in c) for n in range(distance // 2 + 1) for c in combinations(range(64), n)]
    flip = F.explode(F.lit([_signed(mask) for mask in flips]))
    named = crowded.select("bits", flip.alias("flip")).groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("name"))
    # a name has at most as many members as there are flips
    members = named.agg(F.min("bits").alias("a"), F.collect_list("bits").alias("members")).where(F.size("members") > 1)
    return members.select("a", F.explode("members").alias("b")).where("a < b")


def links(distinct: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct ``bits`` within ``distance`` of each other."""
    if distance not in (2, 4):
        raise ValueError("distance must be 2 or 4 bits")
    masks = [_signed(sum(0xFF << 8 * byte for byte in triple)) for triple in _triples()]
    # a key holds the bytes at a triple and the triple's number; should two triples
    # give one key by chance, that only costs a comparison
    keys = [F.col("bits").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(i)) for i, mask in enumerate(masks)]
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    posted = distinct.select("bits").repartition(tasks, "bits").select("bits", F.explode(F.array(*keys)).alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    members = posted.join(shared.where(f"n <= {crowd}").select("key"), "key")
    found = _forest(members.groupBy("key").agg(F.collect_list("bits").alias("members")), distance)
    if not shared.where(f"n > {crowd}").isEmpty():
        crowded = posted.join(shared.where(f"n > {crowd}").select("key"), "key", "left_semi")
        found = found.union(_stars(crowded.select("bits").distinct(), distance))
    return found.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component as ``root``, for all nodes of ``a, b`` links.

    Nodes are hung under the smallest neighbour of each node in turn until
    every component is a star. Few rounds are needed, as paths shrink by a
    factor each time, and no node's neighbours are ever gathered.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root")
    before = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = hung.groupBy("u").agg(F.min("v").alias("m"))
        nodes = hung.join(smallest, "u").select(F.explode(F.array("u", "v")).alias("node"), F.col("m").alias("root"))
        edges = nodes.where("node <> root").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, crowd: int = CROWD
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest id of the component) per document."""
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct, distance, crowd).checkpoint()).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").select("bits", F.coalesce("root", "bits").alias("root"), "first")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    # one component may hold a large part of all fingerprints: its members are dealt over several tasks
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    dealt = rooted.withColumn("part", F.pmod(F.xxhash64("bits"), F.lit(SPREAD)).cast("int"))
    joined = dealt.join(smallest.select("root", "component_id", parts), ["root", "part"], "left")
    of_bits = joined.select("bits", F.coalesce("component_id", "first").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(of_bits, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, store: TableStore, shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """``docs`` with one document of each component, in unchanged columns.

    Rows are numbered and staged in ``store`` first, so repeated or missing ids
    do no harm: of equal rows one stays.
    """
    rows = store.stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    grouped = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle, distance)
    others = grouped.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return rows.join(others, "row", "left_anti").select("doc.*")
