"""Language, toxicity and quality: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from basketry.llm import language, quality, toxicity
from basketry.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, " 12 ?!"), (4, "word " * 20_000)]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


def test_language_of_held_out_documents(spark, folder):
    found = language.run_language_identification(spark, folder).where("held_out")
    found = found.join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    right, rejected, score = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int")), F.max("score")).first()
    assert right > 0.97
    assert rejected < 0.02
    assert score <= 1


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame(ODD, "doc_id int, text string")
    known = {"aa": b"word words wording", "bb": b"other things entirely"}
    found = {r.doc_id: r for r in language.identify_languages(docs, known).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3
    assert found[4].lang_pred == "aa"
    assert [r.doc_id for r in language.with_known_language(docs, known).collect()] == [4]
    assert language.language_dictionaries(docs.withColumn("lang", F.lit(None).cast("string"))) == {}
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_texts_too_short_to_tell_are_kept_with_the_likeliest_language(spark):
    docs = spark.createDataFrame([(1, "Word."), (2, "Thin"), (3, "Zz 12"), (4, "?"), (5, "qxj vkw zpy " * 90)], "doc_id int, text string")
    known = {"aa": b"word words wording", "bb": b"other things entirely"}
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in language.identify_languages(docs, known).collect()}
    assert found == {1: ("aa", False), 2: ("bb", False), 3: ("aa", False), 4: ("und", True), 5: ("aa", True)}
    assert sorted(r.doc_id for r in language.with_known_language(docs, known).collect()) == [1, 2, 3]


def test_copies_take_no_places_in_a_dictionary(spark):
    names = ["".join(chr(97 + int(d)) for d in str(k)) for k in range(300)]
    copies = spark.range(20_000).select(F.lit("aa").alias("lang"), F.concat(F.lit("Copied text "), F.col("id") % 20).alias("text"))
    others = spark.createDataFrame([(lang, f"{lang} {name}") for lang in ("aa", "bb") for name in names], "lang string, text string")
    found = language.language_dictionaries(copies.union(others))
    words = lambda lang: sorted(f"{lang} {name}" for name in names)
    assert sorted(re.findall("bb [a-j]+", found["bb"].decode())) == words("bb")
    assert found["aa"].count(b"copied text") == 20 and sorted(re.findall("aa [a-j]+", found["aa"].decode())) == words("aa")


def test_dictionaries_hold_whole_texts_of_any_script(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_CHARS", 20_000)
    texts = [(lang, letter * 40 + chr(ord(letter) + k % 9) * (1_000 + k)) for lang, letter in (("aa", "a"), ("zh", "一")) for k in range(90)]
    found = language.language_dictionaries(spark.createDataFrame([*texts, ("aa", "b" * 9_000)], "lang string, text string"))
    sizes = {lang: len(content.decode()) for lang, content in found.items()}
    assert all(17_000 < size < 20_100 for size in sizes.values())
    assert all(text in {t for _, t in texts} for content in found.values() for text in content.decode().split())


def test_toxic_documents_that_training_has_not_seen(spark, folder):
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    unseen = F.col("doc_id") % 4 == 0
    chain = toxicity.learn_from_labels(docs, labels.where(~unseen))
    assert chain.categories[-1] == "toxic"
    found = toxicity.score_toxicity(docs, chain).join(labels.where(unseen).select("doc_id", F.col("toxic").alias("truth")), "doc_id")
    shares = {r.truth: r.share for r in found.groupBy("truth").agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert shares[0] < 0.01
    assert shares[1] > 0.8


def test_a_chain_without_examples_rejects_nothing(spark):
    docs = spark.createDataFrame(ODD, "doc_id int, text string")
    chain = toxicity.learn_from_labels(docs, spark.createDataFrame([], "doc_id int, toxic int"))
    assert toxicity.without_toxic(docs, chain).count() == len(ODD)
    assert toxicity.score_toxicity(docs.where("false"), chain).count() == 0


def test_quality_of_held_out_documents(spark, folder):
    found = quality.run_quality(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    shares = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg("predicted").alias("share")).collect()}
    assert shares[1] > 0.98
    assert shares[0] < 0.1


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id int, text string")
    rules = quality.RuleEnsemble([(("n_words", True, 5.0), ("marks", False, 0.1))], [2.0], -1.0)
    scores = {r.doc_id: r.score for r in quality.with_statistics(docs).withColumn("score", rules.score()).collect()}
    assert scores[1] == scores[2] == pytest.approx(0.2689, abs=1e-3)
    assert scores[4] == pytest.approx(0.7311, abs=1e-3)
    assert quality.train_quality(docs, spark.createDataFrame([], "doc_id int, quality int")).rules == []
