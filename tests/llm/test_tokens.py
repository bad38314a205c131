"""Token operators against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from brokerflow.llm import byte_pieces, packing, token_counts
from brokerflow.llm.word_pieces import WORD_TOKENIZER, tokenizer_file, word_pieces

WORDS, BYTES = tokenizer_file(WORD_TOKENIZER), tokenizer_file(byte_pieces.BYTE_TOKENIZER)
SCHEMA = "doc_id bigint, text string, n_tokens string, ids int"
# made-up texts: other scripts, special strings, long runs, odd spaces
TEXTS = [
    None, "", " ", "It's 12 o'clock", "ΣΑΣ İstanbul ½ x²", "日本語 テキスト", "a" * 5000, "\x1cq\x85z\xa0a ŉ ǅ Ɓ",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>", "👩‍👩‍👧 ’s", "the same text", "the same text", "word " * 3000,
]


def plain_ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA)


def test_word_pieces_equal_the_library():
    rng = random.Random(1)
    letters = "aé's<|endoftext|> \n\t1²ΣσİςÉ日,.!_-\xa0\x1f"
    texts = [t for t in TEXTS if t] + ["".join(rng.choices(letters, k=60)) for _ in range(300)]
    tokenizer = Tokenizer.from_file(WORDS)
    for text in texts:
        assert word_pieces(WORDS).ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("common", [token_counts.COMMON, 9, 0])
def test_counts(docs, common):
    rows = token_counts.count_tokens(docs, WORDS, 100, common).collect()
    expected = [(len((t or "").encode()), len(plain_ids(WORDS, t))) for t in TEXTS]
    assert sorted((r.n_bytes, r.n_tokens) for r in rows) == sorted(expected)
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)


def test_joined_halves_equal_one_encoding():
    rng, coder, tokenizer = random.Random(2), byte_pieces.byte_pieces(BYTES), Tokenizer.from_file(BYTES)
    for alphabet in ("a", "aab ", "ab'sre \n", " \n\t", "é日x'", "the ing'll !?19"):
        for _ in range(60):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 300)))
            parts = coder.halves(text, rng.choice([26, 40, 100]))
            ids = coder.join_all([coder.encode(part) for part in parts])
            assert "".join(parts) == text == coder.decode(ids)
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_halves_are_joined_within_runs_of_wide_blanks():
    """Blanks of one to three bytes, whose tokens can end inside a character."""
    rng, coder, tokenizer = random.Random(3), byte_pieces.byte_pieces(BYTES), Tokenizer.from_file(BYTES)
    blanks = [" ", "  ", "\u2003", "\u2003 ", " \u2003", "a", "bc", "\u3000", "\xa0", "\n", "12", "é", "'s", "."]
    for _ in range(10_000):
        text = "".join(rng.choices(blanks[: rng.choice([6, 9, 14])], k=rng.randint(10, 120)))
        ids = coder.join_all([coder.encode(part) for part in coder.halves(text, rng.choice([26, 40, 80]))])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_digests(docs):
    def digest(text):
        ids = np.array(plain_ids(BYTES, text), "<u4")
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    rows = byte_pieces.encoding_digests(docs, BYTES, part_chars=64).collect()
    assert sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows) == sorted(map(digest, TEXTS))


def test_every_token_is_packed_once_without_padding(docs):
    pieces = packing.piece_checksums(packing.packed_documents(docs.where("doc_id IS NOT NULL"), WORDS)).collect()
    for i, text in enumerate(TEXTS[1:], 1):
        ids, at = np.array([*plain_ids(WORDS, text), 2], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for number in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096 and at & (at - 1) == 0


def test_packing_keeps_all_limits(spark):
    rng = random.Random(3)
    examples = [(i, bytes(4 * (n := rng.randint(1, 90))), rng.randint(0, n)) for i in range(400)]
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=40, pool=16)
    rows = packing.pack(spark.createDataFrame(examples, packing.EXAMPLES), limits).collect()
    prompts = {i: prompt for i, _, prompt in examples}
    assert sum(r.length for r in rows) == sum(len(ids) // 4 for _, ids, _ in examples)
    for number in {r.sequence_id for r in rows}:
        own = [r for r in rows if r.sequence_id == number]
        loss = sum(max(0, r.start + r.length - max(r.start, prompts[r.doc_id])) for r in own)
        assert sum(r.length for r in own) <= 64 and len(own) <= 4 and loss <= 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, WORDS).count() == 0
    assert byte_pieces.encoding_digests(none, BYTES).count() == 0
    assert packing.packed_documents(none, WORDS).count() == 0
