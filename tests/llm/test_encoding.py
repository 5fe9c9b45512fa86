"""Piece encoding equals the reference tokenizer's; section counts add up to whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from basketry.llm import pieces, token_counts

# Invented texts with runs of spaces, unknown characters and characters of several bytes.
TEXTS = ["Hello  wörld 漢\U0001f999 \n x ", " a", "", "   ", "a²b ²., __{x}", "don't 12.5", "\n\n", "word " * 5000, "x" * 3000]


@pytest.fixture(scope="module")
def model():
    return pieces.default_model()


def test_shortest_paths_are_the_tokenizer_s_encoding(model):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    compiled, rng = pieces.PieceTransducer(model), random.Random(3)
    for text in TEXTS + ["".join(rng.choice("ab cdethénsx.,'_1² \n漢") for _ in range(rng.randrange(60))) for _ in range(3000)]:
        ids = compiled.encode(text)
        assert ids == reference.encode(text)
        assert compiled.decode(ids) == text


def test_merged_pieces_are_found_without_weighing_every_arc(model):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    compiled, rng = pieces.PieceTransducer(model), random.Random(4)
    compiled.arcs = None  # the lattice of all arcs
    short = sorted(text for text in compiled.ids if len(text) < 4)
    for text in TEXTS + [" ".join("".join(rng.choices(short, k=5)).replace(pieces.SPACE, "") for _ in range(9)) for _ in range(1000)]:
        assert compiled.encode(text) == reference.encode(text)


def test_a_unigram_model_takes_the_likeliest_pieces():
    import struct

    def field(number, value):
        if isinstance(value, int):
            return bytes([number << 3, value])
        return bytes([number << 3 | 2, len(value)]) + value

    scored = [("<unk>", 0.0, 2), ("▁", -2.0, 1), ("a", -3.0, 1), ("b", -3.0, 1), ("ab", -4.0, 1), ("▁a", -4.5, 1)]
    model = b"".join(field(1, field(1, t.encode()) + b"\x15" + struct.pack("<f", s) + field(3, k)) for t, s, k in scored)
    model += field(2, field(3, 1)) + field(3, field(1, b"identity"))
    compiled = pieces.PieceTransducer(model)
    assert compiled.encode("ab") == [1, 4]  # 2 + 4 weighs less than 4.5 + 3
    assert compiled.encode("a?") == [5, 0]


def test_encoded_tables_decode_to_their_texts(spark, model):
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None), (1, " a")], "doc_id int, text string")
    encoded = pieces.encode_texts(docs, model)
    assert encoded.where("not exact").count() == 0
    back = [(r.doc_id, r.text) for r in pieces.decode_ids(encoded, model).collect()]
    assert sorted(back, key=str) == sorted([(r.doc_id, r.text) for r in docs.collect()], key=str)


def test_boundary_tokens_follow_the_rule():
    lengths, starts = np.array([3, 4, 2]), np.array([0, 4, 8])
    assert token_counts.attribute(lengths, starts, "most").tolist() == [1, 2, 0]
    assert token_counts.attribute(lengths, starts, "start").tolist() == [2, 1, 0]


def test_section_counts_add_up(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    texts = [*TEXTS, None, "one\ntwo\n\nthrée"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = token_counts.section_tokens(docs, ranks).toPandas()
    encoding, _ = token_counts._encoding(ranks)
    for doc, own in found.groupby("doc_id"):
        assert own.n_tokens.sum() == len(encoding.encode_ordinary(texts[doc] or ""))
        assert own.end.max() == len(texts[doc] or "")
    last = found[found.doc_id == len(texts) - 1].sort_values("section")
    assert ["one\ntwo\n\nthrée"[a:b] for a, b in zip(last.start, last.end)] == ["one\n", "two\n", "\n", "thrée"]
    with pytest.raises(ValueError):
        token_counts.section_tokens(docs, ranks, rule="all")


def test_long_runs_of_white_space(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding, lengths = token_counts._encoding(ranks)
    for text in ("a" + " " * 20_000 + "b", "\n" * 30_000, " \t" * 9_000 + "\nx" + " " * 12_000):
        assert token_counts.encode(encoding, text) == encoding.encode_ordinary(text)
    found = token_counts.section_tokens(spark.createDataFrame([(1, "a" + " " * 5_000_000 + "b")], "doc_id int, text string"), ranks).collect()
    assert [(r.start, r.end) for r in found] == [(0, 5_000_002)] and found[0].n_tokens > 1_000
    assert token_counts.section_tokens(spark.createDataFrame([], "doc_id int, text string"), ranks).count() == 0
