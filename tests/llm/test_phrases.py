"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tenantscope.llm import phrases
from tenantscope.llm.staging import Stages

SCHEMA = "text string, lang string, phrase string, total int, size int, a int"


def brute(rows, least, most=2000):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least}
        rows = []
        for phrase, a in frequent.items():
            inside = any(len(q) > len(phrase) and b >= a and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))
                         for q, b in frequent.items())
            if len(phrase) > 1 and not inside:
                cuts = [(1000 * a * words[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


def texts(seed):
    """Made-up texts with set phrases, in several languages, some of them odd."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Ünïcode", "x", "été", "New", "York", "city", "a"] + [f"w{k}" for k in range(30)]
    fixed = ["new york city hall", "in spite of", "É tu Brute", "one two three four five six"]
    rows = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(60)):
            words.append(rng.choice(fixed) if rng.random() < 0.15 else rng.choice(vocabulary))
            words.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"]))
        rows.append(("".join(words), rng.choice(["en", "en", "fr", None, ""])))
    return rows + [(None, "en"), ("", None), (" ., ", "xx"), ("the the the " * 3000, "en"), ("aa " * 50 + "aa", "und")]


@pytest.mark.parametrize(("seed", "words", "least"), [(1, 400, 12), (2, 6_000_000, 5), (3, 50, 12)])
def test_matches_plain_counts(spark, monkeypatch, seed, words, least):
    monkeypatch.setattr(phrases, "SHARD_WORDS", words)
    monkeypatch.setattr(phrases, "COUNTED_WORDS", words // 2)
    monkeypatch.setattr(phrases, "HELD_PHRASES", words // 4)
    rows = texts(seed)
    table = spark.createDataFrame([(t, lang, "x", 1, 1, 1) for t, lang in rows], SCHEMA).repartition(7)
    got = phrases.collocations(spark, table, least)
    assert {tuple(r) for r in got.collect()} == brute(rows, least)


def test_full_bitmap_changes_nothing(spark, monkeypatch):
    """With a bitmap of few bits nearly every phrase passes it and is counted."""
    monkeypatch.setattr(phrases, "BITMAP_BITS", 7)
    rows = texts(4)
    got = phrases.collocations(spark, spark.createDataFrame(rows, "text string, lang string"), 8, 25)
    assert {tuple(r) for r in got.collect()} == brute(rows, 8, 25)


def test_empty_table(spark):
    assert phrases.collocations(spark, spark.createDataFrame([], "text string, lang string")).count() == 0


def test_no_small_shards_are_left_over(spark, monkeypatch):
    """In a small shard nearly every phrase would reach its share and be reported."""
    monkeypatch.setattr(phrases, "SHARD_WORDS", 1000)
    table = spark.createDataFrame([("word " * 100, "en")] * 40, "text string, lang string").coalesce(3)
    stages = Stages(spark, "shards")
    phrases.frequent_phrases(spark, table, stages, 100)
    shares = [r["gain"] + 1 for r in spark.read.parquet(f"{stages.folder}/mined").where("hash IS NULL").collect()]
    assert len(shares) == 5 and min(shares) >= 15
