"""Mixtures take the target of every source, cut no word twice in a pass, and repeat exactly."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from basketry.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, number int, start string"


def targets_by_hand(sizes, weights, most=3):
    """Shares by weight; whoever is above its limit stops there, and the rest share what is left."""
    targets, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    """One source with half of all words, one with a single long text, a tiny one, and odd rows."""
    text = lambda i, n: "".join(f"w{i}_{k}{' ' if k % 7 else chr(10)}" for k in range(n))
    rows = [(i, text(i, 20 + i % 50), "big", 1, "s") for i in range(300)] + [(i, text(i, 30), None, 1, "s") for i in range(300, 400)]
    rows += [(400, text(400, 4000), "long", 1, None), (401, " tiny text ", "tiny", 1, None), (402, None, "big", 1, None), (403, " \t", "none", 1, None), (404, "", None, 1, None)]
    return spark.createDataFrame(rows + [rows[5]] * 3, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def mixed(docs):
    placed = mixing.place_documents(docs)
    targets = mixing.source_targets(mixing.source_sizes(placed).withColumn("weight", F.col("number") % 3 + 1))
    return placed, targets, mixing.draw_mixture(placed, targets, block_words=40, shard_words=1500)


def test_every_source_gives_its_target(docs, mixed):
    placed, targets, mixture = mixed
    found = {r["source"]: r for r in targets.collect()}
    assert sorted(found, key=lambda s: (s is None, s)) == [s for s, _ in sorted(((s, r["number"]) for s, r in found.items()), key=lambda x: x[1])]
    expected = targets_by_hand({s: r["source_size"] for s, r in found.items()}, {s: r["number"] % 3 + 1 for s, r in found.items()})
    assert {s: round(r["target"], 6) for s, r in found.items()} == {s: round(t, 6) for s, t in expected.items()}
    taken = mixing.words_taken(placed, mixture).collect()
    assert len(taken) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in taken)
    for source, target in expected.items():
        assert abs(sum(r["taken"] for r in taken if r["source"] == source) - target) <= 40


def test_shards_are_disjoint_even_and_hold_all_sources(mixed):
    rows = mixed[2].collect()
    words = Counter((r["number"], r["start"] + k, r["pass"]) for r in rows for k in range(r["first_word"], r["first_word"] + r["n_words"]))
    assert max(words.values()) == 1
    per_shard = defaultdict(int)
    for r in rows:
        per_shard[r["shard"]] += r["n_words"]
    assert len(per_shard) == round(sum(per_shard.values()) / 1500) and max(per_shard.values()) < 1.3 * min(per_shard.values())
    assert sorted(rows) == sorted(mixed[2].collect())


def test_whole_passes_give_the_texts_back(spark, docs, mixed, tmp_path):
    mixing.write_shards(docs.dropDuplicates(["doc_id"]), mixed[2].where("pass = 0"), str(tmp_path / "shards"))
    found = defaultdict(dict)
    for r in spark.read.parquet(str(tmp_path / "shards")).collect():
        found[r["doc_id"]][r["first_word"]] = r["text"]
    assert "".join(found[400][k] for k in sorted(found[400])) in docs.where("doc_id = 400").first()["text"]
    assert found[401] == {0: " tiny text "}


def test_hypergeometric_is_the_exact_quantile(spark):
    cases = [(t, k, n, u / 20 + 0.013) for t, k, n in [(50, 20, 25), (7, 0, 3), (7, 7, 3), (400, 3, 200), (0, 0, 0), (90, 45, 0)] for u in range(19)]
    found = spark.createDataFrame(cases, "t bigint, k bigint, n bigint, u double").withColumn("x", mixing.hypergeometric(*map(F.col, "tknu")))
    for t, k, n, u, x in found.collect():
        reached, expected = 0.0, -1
        while reached < u:
            expected += 1
            reached += comb(k, expected) * comb(t - k, n - expected) / comb(t, n) if expected <= n else 1
        assert x == expected


def test_empty_corpus_gives_an_empty_mixture(spark, docs):
    placed = mixing.place_documents(docs.limit(0))
    targets = mixing.source_targets(mixing.source_sizes(placed).withColumn("weight", F.lit(1)))
    assert mixing.draw_mixture(placed, targets).count() == 0
