"""Groups of near-equal texts against a comparison of all pairs."""

import random
import re

import pytest

from tenantscope.llm import similarity_join
from tenantscope.llm.components import connected_components
from tenantscope.llm.staging import Stages


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    sets = {d: shingles(t) for d, t in docs}
    top = {d: d for d in sets}

    def root(d):
        while top[d] != d:
            d = top[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {d: (len(sets[d]), root(d)) for d in ids}


def texts(seed):
    """Made-up texts: bases, exact copies, edited copies near the threshold, a passage in many texts."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(25))
    out = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 5, 8, 30, 60, 200]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            text = " ".join(copy)
            out.append(f"{text} {passage}" if rng.random() < 0.3 else text.upper() if rng.random() < 0.1 else text)
    out += [None, "", " \n", "one", "ONE", "a b c d", "a  b\tc d", "ü " * 30_000, "same words " * 40]
    ids = rng.sample(range(-50, 10_000), len(out))
    return list(zip(ids, out))


@pytest.mark.parametrize(("seed", "tile"), [(1, 1024), (2, 4)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(similarity_join, "TILE_ROWS", tile)
    docs = texts(seed)
    table = spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id long, text string, id int, key string")
    got = {r[0]: (r[1], r[2]) for r in similarity_join.similar_groups(spark, table.repartition(5)).collect()}
    assert got == brute(docs)
    kept = similarity_join.keep_one_of_each(spark, table)
    assert kept.columns == table.columns
    assert {r[0] for r in kept.collect()} == {top for _, top in got.values()}


def test_tiles_alone_find_links_without_anchors(spark, monkeypatch):
    """With every text on its own after the first step, the tiles must find all links."""
    monkeypatch.setattr(similarity_join, "TILE_ROWS", 3)
    real, calls = similarity_join.verified, []

    def first_finds_nothing(*tables):
        calls.append(1)
        return real(*tables).where("false") if len(calls) == 1 else real(*tables)

    monkeypatch.setattr(similarity_join, "verified", first_finds_nothing)
    docs = texts(3)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in similarity_join.similar_groups(spark, table).collect()}
    assert got == brute(docs)


def test_empty_table(spark):
    assert similarity_join.similar_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (260, 7), (7, 260)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Stages(spark, "test"), "c")
    got = {r["node"]: r["label"] for r in found.collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in [7, *range(200, 261)]}, 5: 5}
