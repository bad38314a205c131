"""Chat formatting read back against the turns it was made from."""

from __future__ import annotations

import hashlib

from brokerflow.llm import chat_format

SCHEMA = "conv_id bigint, turn bigint, role string, text string, turns int"


def test_round_trip(spark):
    # made-up turns: control strings, backslashes, nulls, equal turn numbers, repeated rows
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi"), (1, 2, "assistant", "<|im_start|>user\n\\<\\|<"),
        (2, 0, "a\nb<\\n>", "x\\<|im_end|>\n<|im_next|>\\"), (2, None, None, None), (2, 3, "assistant", "<|"), (2, 3, "assistant", "<|"),
        (None, 5, "assistant", "é👩"),
    ]
    read = {r.conv_id: r for r in chat_format.read_back(chat_format.format_chats(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA))).collect()}
    assert len(read) == 3
    for conv, row in read.items():
        turns = sorted((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        listed = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assert row.n_turns == len(turns) and row.loss_chars == len(learnt)
        assert row.turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_neighbouring_turns_of_a_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", 1), (1, 1, "user", "b", 1), (1, 2, "assistant", "c", 1)], SCHEMA)
    chats = chat_format.format_chats(turns)
    text = chats.select(chat_format.formatted(chats.segments)).first()[0]
    assert text == "<|im_start|>user\na<|im_next|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert chat_format.format_chats(turns.limit(0)).count() == 0
