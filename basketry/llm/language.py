"""Language identification by compression.

A zstandard compressor that was primed with text of a language encodes more text of that
language in fewer bytes.  Each text is encoded once per language, and the language with
the smallest result wins.  Where the runner-up is almost as small, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.spark_tools import keep_texts
from basketry.sources.tables import read_table

#: What a language's dictionary is made of at most: whole labelled texts, and their characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 1_000, 400_000
#: Texts are encoded in pieces of this size, so that a long text keeps using the
#: dictionary instead of its own beginning.
PIECE_BYTES, LEVEL = 1_000, 9
#: Least share of the runner-up's bytes that the winner must save.
MIN_MARGIN = 0.003
#: What a piece takes besides its content when it is stored uncompressed.
_FRAME_BYTES = len(zstandard.ZstdCompressor(write_content_size=False).compress(b"a")) - 1

_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-cased words of letters with a space between: style is no sign of a language."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "surrogatepass")


def language_dictionaries(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content per language, from rows with text and a language.

    A fixed pseudo-random draw of distinct texts, the first by their hash, goes in whole until
    there are ``SAMPLE_TEXTS`` or ``SAMPLE_CHARS``.  Texts of more than a tenth of these
    characters are not drawn, as one could fill a dictionary.  Copies count once.  Only hashes
    below a threshold that leaves twice the texts needed are compared at all.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), F.length(text_column).alias("chars"))
    rows = rows.where(f"lang is not null and chars between 1 and {SAMPLE_CHARS // 10}").withColumn("draw", F.xxhash64("text"))
    share = F.least(F.lit(1.0), 2.0 * SAMPLE_TEXTS / F.approx_count_distinct("draw"))
    limits = rows.groupBy("lang").agg((share * 2.0**63 - 2.0**62).alias("share")).collect()
    below = [(F.col("lang") == lang) & (F.col("draw") / 2 < limit) for lang, limit in limits]
    drawn = rows.where(reduce(or_, below, F.lit(False))).dropDuplicates(["lang", "draw"])
    first = Window.partitionBy("lang").orderBy("draw")
    drawn = drawn.withColumn("place", F.row_number().over(first)).withColumn("total", F.sum("chars").over(first))
    texts = drawn.where(f"place <= {SAMPLE_TEXTS} and total <= {SAMPLE_CHARS}").select("lang", "draw", "text")
    found: dict[str, list[bytes]] = {}
    for lang, _, text in sorted(texts.collect()):
        found.setdefault(lang, []).append(_letters(text))
    return {lang: b" ".join(filter(None, letters)) for lang, letters in found.items() if any(letters)}


@lru_cache(maxsize=2)
def _encoders(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    encoders = []
    for _, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        encoders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False))
    return encoders


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float, bool]:
    """(language, score, margin, rejected) of one text; ("und", 0, 0, True) without text, letters or dictionaries.

    ``margin`` is the share of the runner-up's bytes that the winner saves, and a text with
    less than ``MIN_MARGIN`` is rejected.  ``score`` is the winner's weight among all
    languages, 1 when the others are far behind.  Ties go to the language whose name sorts
    first.  Where a text is so short that no dictionary saves a byte of it, the language whose
    dictionary holds it most often wins, and it is not rejected: so little text says nothing
    against it.
    """
    data = _letters(text or "")
    if not dictionaries or not data:
        return "und", 0.0, 0.0, True
    pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
    sizes = np.array([sum(len(e.compress(p)) for p in pieces) for e in _encoders(dictionaries)], float)
    if len(sizes) > 1 and sizes.min() == sizes.max() >= len(data) + len(pieces) * _FRAME_BYTES:
        often = [content.count(data) for _, content in dictionaries]
        return dictionaries[often.index(max(often))][0], (max(often) + 1) / (sum(often) + len(often)), 0.0, False
    best = int(sizes.argmin())
    behind = np.delete(sizes, best) - sizes[best]
    weight = 1 / (1 + np.exp(-behind / (1 + 0.01 * sizes[best])).sum())
    margin = behind.min() / (behind.min() + sizes[best]) if len(behind) else 1.0
    return dictionaries[best][0], float(weight), float(margin), bool(margin < MIN_MARGIN)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: id, lang_pred, score, margin and rejected."""
    known = tuple(sorted(dictionaries.items()))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([classify(t, known) for t in frame["text"]], columns=["lang_pred", "score", "margin", "rejected"])
            found.insert(0, "id", frame["id"].to_numpy())
            yield found

    out = texts.mapInPandas(predict, f"id {dict(texts.dtypes)['id']}, lang_pred string, score double, margin double, rejected boolean")
    return out.withColumnRenamed("id", id_column)


def with_known_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` without the rows whose language is rejected, columns unchanged."""
    known = tuple(sorted(dictionaries.items()))

    def reliable(texts: list[str | None]) -> list[bool]:
        return [not classify(text, known)[3] for text in texts]

    return keep_texts(docs, "text", reliable, lambda: _encoders.cache_clear())


def run_language_identification(spark, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, language_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "margin", "rejected")
