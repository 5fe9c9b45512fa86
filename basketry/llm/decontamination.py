"""Benchmark decontamination: one Aho-Corasick automaton over normalised item text.

The automaton's alphabet is words, not characters: every benchmark word has a number,
each window of consecutive item words is a pattern, and a text is scanned once as its
sequence of word numbers.  Matches are mapped back to character offsets of the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.spark_tools import keep_texts
from basketry.sources.tables import read_table

WINDOW_WORDS = 10
#: Characters of item text in one automaton (some 100 MB); larger benchmarks take more
#: passes, with an automaton each.
ITEM_CHARS = 3_000_000

# Words in UTF-8 with A-Z lower-cased: letters, digits and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>"


def _normal(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str | None], ...], window: int):
    """Word numbers, and the automaton of all windows with (length, item ids)."""
    numbers: dict[bytes, int] = {}
    patterns: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in _WORD.findall(_normal(text))]
        for at in range(max(1, len(words) - window + 1) if words else 0):
            patterns.setdefault(tuple(words[at : at + window]), set()).update([item] if item is not None else [])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, ids in patterns.items():
        automaton.add_word(pattern, (len(pattern), frozenset(ids)))
    automaton.make_automaton()
    return numbers, automaton if patterns else None


def _scan(text: str | None, numbers: dict[bytes, int], automaton) -> tuple[int, list[list[int]], set[str]]:
    """Word count, merged runs [start, end) of hit words, and the items that occur."""
    words = _WORD.findall(_normal(text))
    runs: list[list[int]] = []
    items: set[str] = set()
    if automaton is not None and words:
        for last, (length, ids) in automaton.iter(tuple([numbers.get(w, 0) for w in words])):
            start = last - length + 1
            items |= ids
            while runs and runs[-1][1] >= start:
                start = min(start, runs.pop()[0])
            runs.append([start, last + 1])
    return len(words), runs, items


def _character_spans(text: str, runs: list[list[int]]) -> list[dict[str, int]]:
    """Code point offsets of runs of words."""
    data, spans, at, chars = _normal(text), [], 0, 0
    places = [(m.start(), m.end()) for m in _WORD.finditer(data)]
    for first, end in runs:
        start, stop = places[first][0], places[end - 1][1]
        chars += len(data[at:start].decode("utf-8", "surrogatepass"))
        length = len(data[start:stop].decode("utf-8", "surrogatepass"))
        spans.append({"start": chars, "end": chars + length})
        at, chars = stop, chars + length
    return spans


def _item_parts(benchmark: DataFrame, item_chars: int) -> list[tuple]:
    """(item_id, text) rows, divided so that each part has about ``item_chars`` at most."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("item_text"))
    total = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    parts = max(1, -(-total // item_chars))
    part = F.pmod(F.xxhash64("item", "item_text"), F.lit(parts))
    return [tuple(tuple(row) for row in items.where(part == k).collect()) for k in range(parts)]


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_chars: int = ITEM_CHARS,
) -> DataFrame:
    """Per row of ``docs``: id, n_words, n_hit, items and spans.

    ``benchmark`` has item_id and text (a question, an answer or both).  An item of fewer
    than ``window`` words is one window; one without words has none.  ``n_hit`` counts the
    words inside any occurrence, ``items`` are the ids whose windows occur, and ``spans``
    the character ranges to cut.  Null and wordless texts have no hits.
    """
    parts = _item_parts(benchmark, item_chars)
    found = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("runs"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    kind = dict(found.dtypes)["id"]
    for own in parts:
        last = own is parts[-1]

        def scan(frames: Iterator[pd.DataFrame], own=own, last=last) -> Iterator[pd.DataFrame]:
            numbers, automaton = _automaton(own, window)
            for frame in frames:
                rows = []
                for text, runs, before in zip(frame["text"], frame["runs"], frame["items"]):
                    count, new, ids = _scan(text, numbers, automaton)
                    if runs is not None:
                        new = _merged([[r["start"], r["end"]] for r in runs] + new)
                        ids |= set(before)
                    if last:
                        spans = _character_spans(text, new) if new else []
                        rows.append((count, sum(b - a for a, b in new), sorted(ids), spans))
                    else:
                        rows.append((text, [{"start": a, "end": b} for a, b in new], sorted(ids)))
                columns = ["n_words", "n_hit", "items", "spans"] if last else ["text", "runs", "items"]
                out = pd.DataFrame(rows, columns=columns)
                out.insert(0, "id", frame["id"].to_numpy())
                yield out

        middle = "text string, runs array<struct<start:bigint,end:bigint>>, items array<string>"
        found = found.mapInPandas(scan, f"id {kind}, {_FOUND if last else middle}")
    return found.withColumnRenamed("id", id_column)


def _merged(runs: list[list[int]]) -> list[list[int]]:
    """Overlapping or touching runs joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows in which any benchmark window occurs, columns unchanged."""
    for items in _item_parts(benchmark, ITEM_CHARS):

        def clean(texts: list[str | None], items=items) -> list[bool]:
            numbers, automaton = _automaton(items, window)
            return [not _scan(text, numbers, automaton)[1] for text in texts]

        docs = keep_texts(docs, "text", clean, lambda: _automaton.cache_clear())
    return docs


def run_contamination(spark, folder: str) -> DataFrame:
    """Per document the words and benchmark items that ten-word windows find in it."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
