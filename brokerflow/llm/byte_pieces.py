"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut in halves again and again until its parts are short, and
the parts are encoded in parallel. Going back up the tree, two neighbours are
joined by encoding a window around their border anew. The window grows until
its ids agree with the ids on both sides.

Why agreement is enough: a row of BPE tokens is the encoding of its text if
every two neighbours are what their joint text encodes to. Each such pair lies
in the left part, in the window or in the right part, provided that the window
shares a whole token with either side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerflow.llm.word_pieces import byte_letters

BYTE_TOKENIZER = "byte_bpe_50k.json"
# how this vocabulary cuts a text before it merges bytes
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 32_768


class BytePieces:
    """Encodes and decodes with one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        value = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {
            bytes(value[c] for c in token): i
            for token, i in tokenizer.get_vocab(with_added_tokens=True).items()
            if token not in self.special
        }
        self._coder = tiktoken.Encoding(
            os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special
        )
        spelled = {i: token for token, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        size = max(spelled) + 1
        self._first = np.array([spelled.get(i, b"\0")[0] for i in range(size)], np.uint8)
        self._length = np.array([len(spelled.get(i, b"")) for i in range(size)], np.int64)

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self._coder.encode_to_numpy(text, allowed_special="all"), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self._coder.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def halves(self, text: str, size: int) -> list[str]:
        """The text in parts of at most about ``size`` characters; no special string is cut."""
        if len(text) <= max(size, 2 * max(map(len, self.special), default=0)):
            return [text]
        middle = len(text) // 2
        for special in self.special:
            at = text.find(special, max(0, middle - len(special) + 1), middle + len(special) - 1)
            if at >= 0:
                middle = at if at else at + len(special)
        return self.halves(text[:middle], size) + self.halves(text[middle:], size)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of the joint text of two neighbours."""
        width = 8
        while len(left) and len(right):
            # a window starts and ends between characters, and never at an apostrophe,
            # which could open a contraction that the whole text does not have
            a = max(0, len(left) - width)
            while a and (self._first[left[a]] & 0xC0 == 0x80 or self._first[left[a]] == 0x27):
                a -= 1
            b = min(len(right), width)
            while b < len(right) and self._first[right[b]] & 0xC0 == 0x80:
                b += 1
            window = self.encode(self.decode(np.concatenate([left[a:], right[:b]])))
            ends = np.cumsum(self._length[window])
            right_ends = int(self._length[left[a:]].sum()) + np.cumsum(self._length[right[:b]])
            _, mine, theirs = np.intersect1d(ends, right_ends, return_indices=True)
            # a token that begins inside a character proves nothing: the run of blanks
            # that it ends may be cut before that character, within the token before it
            whole = self._first[window[mine]] & 0xC0 != 0x80
            same = np.flatnonzero((window[mine] == right[theirs]) & whole)
            if a == 0 or window[0] == left[a]:
                if len(same):
                    i, j = mine[same[-1]], theirs[same[-1]]
                    return np.concatenate([left[:a], window[:i], right[j:]])
                if b == len(right):
                    return np.concatenate([left[:a], window])
            width *= 2
        return left if len(left) else right

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Join neighbours pairwise until one row of ids is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def byte_pieces(path: str) -> BytePieces:
    """The coder of a tokenizer file, kept for the life of a Python worker."""
    return BytePieces(path)


def encode_texts(docs: DataFrame, tokenizer: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, 32 bits each) of each whole text.

    Short texts are encoded where they were read. Of longer ones only the parts
    are dealt out over the cluster and meet again one document at a time. Null
    text counts as empty; repeated rows and null ids stay rows of their own.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pieces(tokenizer)
        for batch in batches:
            ids = pa.array([coder.encode(text.as_py()).tobytes() for text in batch["text"]], pa.binary())
            keys = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), ids], names=[*keys, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pieces(tokenizer)
        for batch in batches:
            for at, text in enumerate(batch["text"]):
                parts = coder.halves(text.as_py(), part_chars)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": pa.array([batch["row"][at].as_py()] * len(parts), pa.int64()),
                        "doc_id": pa.array([batch["doc_id"][at].as_py()] * len(parts), pa.int64()),
                        "part": pa.array(range(len(parts)), pa.int32()),
                        "text": pa.array(parts, pa.string()),
                    }
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pieces(tokenizer)
        for batch in batches:
            whole = [
                coder.join_all([np.frombuffer(part["ids"], "<u4") for part in parts.as_py()]).tobytes()
                for parts in batch["parts"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(whole, pa.binary())], names=["doc_id", "ids"])

    short = rows.where(F.length("text") <= part_chars).mapInArrow(encode, "doc_id bigint, ids binary")
    long = (
        rows.where(F.length("text") > part_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut, "row bigint, doc_id bigint, part int, text string")
        .repartition("row", "part")
        .mapInArrow(encode, "row bigint, doc_id bigint, part int, ids binary")
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
        .select("doc_id", "parts")
        .mapInArrow(join, "doc_id bigint, ids binary")
    )
    return short.unionByName(long)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for in column ``decoded``."""

    @F.pandas_udf("string")
    def decode(ids):
        coder = byte_pieces(tokenizer)
        return ids.map(lambda x: coder.decode(np.frombuffer(x, "<u4")))

    return encoded.withColumn("decoded", decode("ids"))


def encoding_digests(docs: DataFrame, tokenizer: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids and of the text decoded from them."""
    coded = decode_ids(encode_texts(docs, tokenizer, part_chars), tokenizer)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
