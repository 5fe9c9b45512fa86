"""The corpus pipeline drops what each stage should, and keeps everything else."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, node string"
# Invented vocabularies of two languages.
WORDS = {"aa": "river stone under the morning light and green fields of quiet water near old houses with open doors".split(), "bb": "ulica kamień pod światłem rano zielone pola cichej wody blisko starych domów z drzwiami otwartymi".split()}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, and one or two for every stage to drop (all made up for the test)."""
    rng, folder = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    write = lambda lang, n: " ".join(rng.choice(WORDS[lang]) + (f"{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" if rng.random() < 0.3 else "") for _ in range(n))
    rows = {k: (write("aa" if k % 2 else "bb", 60), "aa" if k % 2 else "bb") for k in range(200)}
    for k in range(0, 60):
        rows[k] = (f"{rows[k][0]} you pathetic idiot {rows[k][0]}", rows[k][1])
    question = write("aa", 14)
    rows |= {300: (rows[100][0] + " end", "bb"), 301: (f"{write('aa', 30)} {question} {write('aa', 30)}", "aa"), 302: ("?! 12", None), 303: (None, None), 304: ("River.", "aa")}
    documents = [(k, text, lang, "s", len(text or ""), "x") for k, (text, lang) in rows.items()]
    documents.append((100, write("bb", 50), "bb", "s", 1, "x"))  # an id that repeats with another text
    documents.append((300, write("aa", 50), "aa", "s", 1, "x"))
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 1) for k in range(0, 200)], "doc_id bigint, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_own(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.schema == docs.schema
        gone = docs.exceptAll(kept).collect()
        assert docs.count() == kept.count() + len(gone)
        dropped[name] = sorted(r.doc_id for r in gone)
        docs = kept
    assert dropped == {"toxicity": list(range(60)), "language": [302, 303], "near_duplicates": [300], "decontamination": [301]}


def test_whole_pipeline(spark, corpus):
    found = corpus_pipeline.run(spark, corpus).collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(60, 200), 100, 300, 304])
    assert all(r.exact and r.n_tokens == len(r.ids) > 0 for r in found)


def test_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_mixture_before_and_after_the_pipeline(spark, corpus):
    found = {r["lang"]: r for r in corpus_pipeline.report_mixture(spark, corpus).collect()}
    docs = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    assert found.keys() == {"aa", "bb", None}
    for lang, row in found.items():
        own = [d for d in docs if d.lang == lang]
        assert row.documents_before == len(own) and row.characters_before == sum(len(d.text or "") for d in own)
        left = [d for d in own if 60 <= d.doc_id not in (301, 302, 303)]  # an id that repeats counts with both its texts
        assert row.documents_after == len(left) and row.characters_after == sum(len(d.text) for d in left)
        assert row.tokens_after <= row.tokens_before and (row.tokens_after > 0) == bool(left)
