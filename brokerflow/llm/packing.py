"""Packs token sequences of a fixed length from examples of any length.

Each example asks for room in three respects: tokens, one segment, and tokens
that bear loss (all after its prompt). A sequence is filled from a pool of
waiting examples: of those that fit in every respect, the one whose demands
have the largest dot product with the room that is left comes next. When none
fits whole, one is cut to fill the sequence and its rest goes back to the pool,
so each token lies in exactly one piece.

A sequence that ends short (the last ones of a task, or one that ran out of
segments) is split into sequences whose lengths are powers of two, which need
no padding.

Each task packs the rows that it reads, with a pool of bounded size: there is
no shuffle, and a hot source or key makes no difference.

Null text counts as empty and still yields its end token. Null ids and repeated
rows are packed like any others; further columns are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerflow.llm.word_pieces import word_pieces

EXAMPLES = "doc_id bigint, ids binary, prompt_tokens bigint"
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how many examples wait for a place at a time."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    pool: int = 512


@dataclass
class Piece:
    """Part of an example: ``ids`` from ``start`` on, of which the first ``prompt`` bear no loss."""

    doc_id: int | None
    ids: np.ndarray
    prompt: int
    start: int
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc_id, self.ids[:size], min(self.prompt, size), self.start, self.doc_tokens)
        rest = Piece(self.doc_id, self.ids[size:], max(0, self.prompt - size), self.start + size, self.doc_tokens)
        return head, rest


class Pool:
    """Waiting pieces and, row by row, what each asks for."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.capacity = np.array([limits.tokens, 1.0 * limits.segments, limits.loss_tokens])
        self.pieces: list[Piece] = []
        self.needs = np.zeros((limits.pool + 1, 3))

    def add(self, piece: Piece) -> None:
        self.needs[len(self.pieces)] = len(piece.ids), 1, max(0, len(piece.ids) - piece.prompt)
        self.pieces.append(piece)

    def take(self, at: int) -> Piece:
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at] = last
            self.needs[at] = self.needs[len(self.pieces)]
        return piece

    def sequence(self) -> list[Piece]:
        """The pieces of the next sequence."""
        room, chosen = self.capacity.copy(), []
        while self.pieces and room[0] >= 1 and room[1] >= 1:
            needs = self.needs[: len(self.pieces)]
            score = needs @ (room / self.capacity**2)
            score[(needs > room).any(axis=1)] = -1
            at = int(score.argmax())
            if score[at] < 0:
                # nothing fits whole: cut the piece of which most can be placed
                fits = np.minimum(room[0], needs[:, 0] - needs[:, 2] + room[2])
                at = int(fits.argmax())
                if fits[at] < 1:
                    break
                piece, rest = self.take(at).cut(int(fits[at]))
                self.add(rest)
            else:
                piece = self.take(at)
            chosen.append(piece)
            room -= len(piece.ids), 1, max(0, len(piece.ids) - piece.prompt)
        return chosen


def without_padding(pieces: list[Piece], full: int) -> Iterator[list[Piece]]:
    """One sequence, or several whose lengths are powers of two if it is not full."""
    left = sum(len(p.ids) for p in pieces)
    if left == full:
        yield pieces
        return
    waiting = pieces[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        part = []
        while room:
            piece = waiting.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                waiting.append(rest)
            part.append(piece)
            room -= len(piece.ids)
        yield part
        left -= size


def encode_examples(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """The ids of each whole text with ``end_id`` after them; all of them bear loss."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_pieces(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = pa.array([encoder.ids(text.as_py()).tobytes() + end for text in batch["text"]], pa.binary())
            prompts = pa.array(np.zeros(len(ids), np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, prompts], names=["doc_id", "ids", "prompt_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, EXAMPLES)


def pack(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per piece of the packed ``examples`` (``doc_id, ids, prompt_tokens``).

    ``start`` counts the example's tokens before the piece, ``offset`` those of
    its sequence. Sequence ids are unique, not gapless.
    """

    def rows(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        out = []
        for number, pieces in sequences:
            offset = 0
            for p in pieces:
                out.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset))
                offset += len(p.ids)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*out) if out else [[]] * len(kinds)
        names = [column.split()[0] for column in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, done = Pool(limits), []
        number = TaskContext.get().partitionId() << 40

        def close() -> None:
            nonlocal number
            pieces = pool.sequence()
            if not pieces:
                raise ValueError("a limit below one leaves no room for any token")
            for part in without_padding(pieces, limits.tokens):
                done.append((number, part))
                number += 1

        for batch in batches:
            for doc_id, ids, prompt in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "prompt_tokens"))):
                ids = np.frombuffer(ids or b"", "<u4")
                if len(ids):
                    pool.add(Piece(doc_id, ids, prompt or 0, 0, len(ids)))
                while len(pool.pieces) >= limits.pool:
                    close()
                if len(done) >= 256:
                    yield rows(done)
                    done = []
        while pool.pieces:
            close()
            if len(done) >= 256:
                yield rows(done)
                done = []
        yield rows(done)

    return examples.mapInArrow(fill, PIECES)


def packed_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits()) -> DataFrame:
    """The pieces of all whole texts, packed into sequences."""
    return pack(encode_examples(docs, tokenizer), limits)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a CRC-32 in the place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
