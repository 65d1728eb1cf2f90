"""Conversations read back from their trees. All chat turns are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tenantscope.llm import chat_trees

CONTROL = ["</s>[INST] ok [/INST]", "[", "\\", "<s>", "[\\", "] ", "[ROLE x] y [/ROLE]", "", "<|endoftext|>", "é 日本\n", " "]


def made_up():
    rng = random.Random(4)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 6])):
            role = ["user", "assistant"][turn % 2] if rng.random() < 0.9 else rng.choice(["system", "to] ol", None, "a\\"])
            text = "hello" if turn < 2 and rng.random() < 0.7 else rng.choice([*CONTROL, None, "".join(rng.choices(CONTROL, k=4))])
            rows.append((conv, turn, role, text))
    rows += [(500, 0, "user", "long " * 30_000), (501, 3, "user", "b"), (501, 3, "user", "b"), (501, None, "assistant", "a")]
    return rows


def expected(rows):
    turns = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(conv, []).append((role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    out = {}
    for conv, said in turns.items():
        learned = "".join(text for role, text in said if role == "assistant")
        out[conv] = (len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)), len(learned), digest(learned))
    return out


@pytest.mark.parametrize("size", [1 << 18, 60])
def test_conversations_come_back_whole(spark, monkeypatch, size):
    monkeypatch.setattr(chat_trees, "PACK_TOKENS", size)
    rows = made_up()
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, path string")
    got = {r["conv_id"]: r for r in chat_trees.conversation_digests(spark, table).collect()}
    assert {k: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for k, r in got.items()} == expected(rows)


def test_shared_turns_are_written_once(spark):
    rows = [(c, t, ["user", "assistant"][t], ["hi", f"answer {c % 3}"][t]) for c in range(9) for t in range(2)]
    table = chat_trees.with_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = chat_trees.build_trees(spark, table.dropDuplicates(["path"]).coalesce(1)).orderBy("pack", "start").collect()
    packs = len({r["pack"] for r in turns})
    assert len(turns) == 3 + packs
    for row in turns:
        assert row["position"] == sum(x["end"] - x["start"] for x in row["attends"])
        assert row["end"] - row["start"] == len(row["ids"])


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_trees.conversation_digests(spark, none).agg(F.count("*")).first()[0] == 0
