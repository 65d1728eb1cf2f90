"""Chat conversations as token trees: turns that conversations share are written once.

Conversations with the same first turns form a prefix tree. Sorted by their turns,
each one only adds what the one before it lacks, which is the tree in depth-first
order. Every turn written says where its tokens start in its pack, the position id of
its first token within the conversation, and the token intervals of the turns before
it, which are what it may attend to. A pack closes after ``PACK_TOKENS`` tokens and
holds all that its turns attend to, so packs are read and trained on alone; a large tree
spans several packs and repeats only the turns open at the cut.

The template marks turns with control strings that begin with ``[`` or ``<``. In
texts and role names, each of these characters and the backslash gets a backslash
after it, so that no text can contain a control string, and taking those out again
restores it. Only the tokens of assistants' texts are under the loss mask.

Rows are ordered by turn, then role and text; repeated rows are turns of their own. Null
texts and roles count as empty. Only the four named columns are read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm import text_arrays
from tenantscope.llm.byte_pairs import loaded_vocabulary, shared_vocabulary
from tenantscope.llm.staging import Stages

PACK_TOKENS = 1 << 18


def escape(text: str) -> str:
    return re.sub(r"[\[<\\\]]", r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([\[<\\\]])\\", r"\1", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text of a turn, the escaped text, and what follows."""
    if role == "assistant":
        return " ", escape(text), " </s>"
    if role == "user":
        return "<s>[INST] ", escape(text), " [/INST]"
    return f"<s>[ROLE {escape(role)}] ", escape(text), " [/ROLE]"


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if formatted.startswith(" "):
        return "assistant", unescape(formatted[1:-len(" </s>")])
    if formatted.startswith("<s>[INST] "):
        return "user", unescape(formatted[len("<s>[INST] "):-len(" [/INST]")])
    role, text = formatted[len("<s>[ROLE "):-len(" [/ROLE]")].split("] ", 1)
    return unescape(role), unescape(text)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_TURNS = pa.schema([
    ("pack", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()),
    ("attends", pa.list_(_SPAN)), ("loss", _SPAN), ("ids", pa.list_(pa.int32())), ("conversation", pa.string())])
_TURNS_SQL = ("pack string, start long, end long, position long, attends array<struct<start: long, end: long>>, "
              "loss struct<start: long, end: long>, ids array<int>, conversation string")


def with_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, path): path has a digest for each turn and all before it."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    after = lambda path, x: F.sha2(F.concat_ws("\n", F.coalesce(F.get(path, F.size(path) - 1), F.lit("")),
                                               F.sha2(x["role"], 256), x["text"]), 256)
    path = F.aggregate("turns", F.array().cast("array<string>"), lambda path, x: F.concat(path, F.array(after(path, x))))
    return whole.withColumn("path", path)


def build_trees(spark: SparkSession, conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Turns in depth-first order. ``conversations`` are different ones, as (turns, path)."""
    shared = shared_vocabulary(spark, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, pieces = loaded_vocabulary(shared.value)
        open_turns: list[tuple[str, int, int, int]] = []  # digest, start, end, next position
        pack, used = uuid.uuid4().hex, 0
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                rows = whole.slice(first, 1000).to_pylist()
                parts = pa.array([part for row in rows for x in row["turns"] for part in turn_parts(x["role"], x["text"])])
                ids = []
                for _, data, offsets in text_arrays.chunks(parts):
                    tokens, ends = pieces.encode(data, offsets)
                    ids += np.split(tokens, ends[1:-1])
                out, done = [], 0
                for row in rows:
                    path = row["path"]
                    if used >= PACK_TOKENS:
                        pack, used, open_turns = uuid.uuid4().hex, 0, []
                    same = 0
                    while same < min(len(path), len(open_turns)) and open_turns[same][0] == path[same]:
                        same += 1
                    del open_turns[same:]
                    for depth in range(same, len(path)):
                        before, text, after = ids[done + 3 * depth:done + 3 * depth + 3]
                        position = open_turns[-1][3] if open_turns else 0
                        size = len(before) + len(text) + len(after)
                        speaks = row["turns"][depth]["role"] == "assistant"
                        loss = {"start": used + len(before), "end": used + len(before) + len(text)} if speaks else None
                        out.append({
                            "pack": pack, "start": used, "end": used + size, "position": position,
                            "attends": [{"start": x[1], "end": x[2]} for x in open_turns], "loss": loss,
                            "ids": np.concatenate((before, text, after)),
                            "conversation": path[-1] if depth == len(path) - 1 else None})
                        open_turns.append((path[depth], used, used + size, position + size))
                        used += size
                    done += 3 * len(path)
                yield pa.RecordBatch.from_pylist(out, schema=_TURNS)

    return conversations.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(write, _TURNS_SQL)


_READ = pa.schema([("conversation", pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                   ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_trees(spark: SparkSession, turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each conversation put together again from its pack, as counts and digests."""
    shared = shared_vocabulary(spark, vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = loaded_vocabulary(shared.value)
        text_of = lambda ids: pairs.decode(np.asarray(ids, np.int64))[0].tobytes().decode("utf-8", "replace")
        pack, seen = None, {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["pack"] != pack:
                    pack, seen = row["pack"], {}
                loss = row["loss"]
                learned = unescape(text_of(row["ids"][loss["start"] - row["start"]:loss["end"] - row["start"]])) if loss else ""
                seen[row["start"]] = text_of(row["ids"]), learned
                if row["conversation"] is None:
                    continue
                chain = [seen[x["start"]] for x in row["attends"]] + [seen[row["start"]]]
                said = "".join(f"{role}\n{text}\n" for role, text in (read_turn(x) for x, _ in chain))
                learned = "".join(x for _, x in chain)
                out.append({
                    "conversation": row["conversation"], "n_turns": len(chain),
                    "turns_sha256": hashlib.sha256(said.encode()).hexdigest(), "loss_chars": len(learned),
                    "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                    "formatted_chars": sum(len(x) for x, _ in chain)})
            yield pa.RecordBatch.from_pylist(out, schema=_READ)

    ordered = turns.repartition("pack").sortWithinPartitions("pack", "start")
    return ordered.mapInArrow(read, ", ".join(f"{x.name} {'string' if x.type == pa.string() else 'long'}" for x in _READ))


def conversation_digests(spark: SparkSession, conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write the trees of all conversations and read every conversation back from them."""
    stages = Stages(spark, "chat_trees")
    whole = stages.keep("conversations", with_paths(conversations))
    last = F.element_at("path", -1)
    different = whole.groupBy(last.alias("conversation")).agg(F.first("turns").alias("turns"), F.first("path").alias("path"))
    trees = stages.keep("trees", build_trees(spark, stages.keep("different", different), vocabulary))
    found = stages.keep("read", read_trees(spark, trees, vocabulary))
    return whole.select("conv_id", last.alias("conversation")).join(found, "conversation").drop("conversation")
