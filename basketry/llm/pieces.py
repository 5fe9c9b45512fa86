"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The model compiles into three parts.  The normaliser rewrites characters (spaces become
``▁``).  The pieces accept substrings and emit their ids.  The byte fallback accepts any
other character and emits one id per UTF-8 byte.  Composed with an input, these give a
lattice of arcs between character positions, and its best path in the tropical semiring
(weights add along a path, the least total wins) is the encoding.

In a unigram model an arc weighs minus the log-probability of its piece.  A byte-pair model
has no such weights: its merges allow a piece after another only if merging the text of both
gives just these two.  Such a pair weighs nothing and any other is infinitely heavy, which
leaves exactly one finite path, the one that merging finds.  A search that tries long pieces
first meets it after few arcs, so the others are never weighed.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.spark_tools import give_back_memory, in_slices, small_batches
from basketry.sources.tables import read_table

SPACE = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
#: Chunks whose paths a task remembers (some 25 MB), and pairs of pieces that a process knows to fit or not (15 MB).
_PATHS, _PAIRS = 100_000, 200_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at : at + size]
        at += size


class PieceTransducer:
    """A compiled SentencePiece model: ``encode`` and ``decode`` single texts."""

    def __init__(self, model: bytes):
        parts = list(_fields(model))
        trainer = dict(_fields(next((v for f, v in parts if f == 2), b"")))
        rules = dict(_fields(next((v for f, v in parts if f == 3), b"")))
        self.kind = trainer.get(3, _UNIGRAM)
        if self.kind not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        self.form = {"identity": None, "nfkc": "NFKC", "": None}.get(rules.get(1, b"").decode(), "?")
        if self.form == "?":
            raise ValueError(f"normaliser {rules[1].decode()!r} is not supported")
        self.prefix, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        self.ids: dict[str, int] = {}
        self.scores: list[float] = []
        self.output: list[bytes] = []
        self.byte_ids, self.unknown = [0] * 256, 0
        for index, piece in enumerate(dict(_fields(v)) for f, v in parts if f == 1):
            text, kind = piece.get(1, b"").decode(), piece.get(3, _NORMAL)
            self.scores.append(struct.unpack("<f", piece.get(2, b"\0" * 4))[0])
            self.output.append(text.replace(SPACE, " ").encode() if kind in (_NORMAL, _USER_DEFINED) else b"")
            if kind in (_NORMAL, _USER_DEFINED):
                self.ids[text] = index
            elif kind == _BYTE:
                self.byte_ids[int(text[3:5], 16)] = index
                self.output[-1] = bytes([int(text[3:5], 16)])
            elif kind == 2:
                self.unknown = index
        self.fallback = any(self.byte_ids)
        self.reach: dict[str, int] = {}  # length of the longest piece that begins with these three characters
        for text in self.ids:
            self.reach[text[:3]] = max(len(text), self.reach.get(text[:3], 2))
        self.last_resort = 10 - min(self.scores, default=0.0)
        self.pairs: dict[int, bool] = {}  # by the first piece's id, times the number of pieces, plus the second's
        self.merges: dict[int, tuple[tuple[float, str, str], ...]] = {}
        if self.kind == _BPE:  # pieces that merging can never produce are no arcs
            self.merges = {i: self._merges(t) for t, i in self.ids.items()}
            self.ids = {t: i for t, i in self.ids.items() if self.merges[i][-1][1] == t}
        self.chunks = self._chunks()
        self.arcs = ahocorasick.Automaton()
        for text, piece in self.ids.items():
            self.arcs.add_word(text, (len(text), piece))
        self.arcs.make_automaton()
        self.path = lru_cache(_PATHS)(self._shortest_path)

    def _chunks(self) -> re.Pattern:
        """Splits a text only where no piece can lie across, so that chunks have own paths."""
        inner = [p.lstrip(SPACE) for p in self.ids]
        if any(SPACE in p for p in inner):
            return re.compile(r"(?s).+")
        mixed = {c for p in inner if not p.isalnum() for c in p if c.isalnum()}
        if len(mixed) > 100:
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        odd = re.escape("".join(sorted(mixed)))
        return re.compile(f"{SPACE}*[^\\W_{odd}]+|{SPACE}*(?:[\\W_{odd}](?<!{SPACE}))+|{SPACE}+")

    def _merges(self, text: str) -> tuple[tuple[float, str, str], ...]:
        """How byte-pair merging, the best-scored pair first, goes on a piece's text.

        Each merge's score, with the first and the last part before it; at the end, no score and what is left.
        """
        parts, steps = list(text), []
        while True:
            joined = [self.ids.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [(-self.scores[i], k) for k, i in enumerate(joined) if i is not None]
            if not known:
                return (*steps, (-inf, parts[0], parts[-1]))
            cost, k = min(known)
            steps.append((-cost, parts[0], parts[-1]))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _weight(self, before: int, piece: int) -> float:
        """Weight of the arc of ``piece`` after the piece ``before`` (-1: none or bytes)."""
        if self.kind == _UNIGRAM:
            return -self.scores[piece]
        return 0.0 if before < 0 or self._fits(before, piece) else inf

    def _fits(self, one: int, two: int) -> bool:
        """Whether merging the text of both pieces gives just these two.

        Each is merged as it would be alone, unless a merge across their border comes first.
        """
        left, right = iter(self.merges[one]), iter(self.merges[two])
        (own, _, end), (other, start, _) = next(left), next(right)
        while True:
            across = self.ids.get(end + start)
            if across is not None and self.scores[across] > own and self.scores[across] >= other:
                fits = False
                break
            if own == other == -inf:
                fits = True
                break
            if own >= other:
                own, _, end = next(left)
            else:
                other, start, _ = next(right)
        if len(self.pairs) >= _PAIRS:
            self.pairs.clear()
        self.pairs[one * len(self.scores) + two] = fits
        return fits

    def _fall_back(self, chunk: str, end: int, cost: list[float], back: list) -> None:
        """The byte arc of the character before ``end``, where that is no piece itself."""
        if cost[end] == inf and chunk[end - 1] not in self.ids:
            cost[end], back[end] = cost[end - 1] + self.last_resort, (end - 1, -1)

    def _finite_path(self, chunk: str) -> list[tuple[int, int]]:
        """Starts and pieces (-1: bytes) of the one path that merging allows; none if there is no such path.

        Only one path leads to a position, so a position without a way on is not tried again.
        """
        ids, pairs, reach, pieces, size = self.ids, self.pairs, self.reach, len(self.scores), len(chunk)
        path: list[tuple[int, int]] = []
        dead: set[int] = set()
        start, before, end = 0, -1, min(size, reach.get(chunk[:3], 2))
        while start < size:
            while end > start:
                piece = ids.get(chunk[start:end])
                if piece is not None and end not in dead:
                    fits = before < 0 or pairs.get(before * pieces + piece)
                    if self._fits(before, piece) if fits is None else fits:
                        break
                end -= 1
            else:
                piece, end = -1, start + 1
                if end in dead or chunk[start] in ids:
                    if not path:
                        return []
                    dead.add(start)
                    end = start - 1
                    start, _ = path.pop()
                    before = path[-1][1] if path else -1
                    continue
            path.append((start, piece))
            start, before = end, piece
            end = min(size, start + reach.get(chunk[start : start + 3], 2))
        return path

    def _lightest_path(self, chunk: str) -> list[tuple[int, int]]:
        """Starts and pieces (-1: bytes) of the path of least weight, from all arcs of the lattice."""
        size = len(chunk)
        cost = [0.0] + [inf] * size
        back = [(0, -1)] * (size + 1)
        ends = 0
        for last, (length, piece) in self.arcs.iter(chunk):
            while ends < last:  # characters that no arc reaches fall back to bytes
                ends += 1
                self._fall_back(chunk, ends, cost, back)
            start = last + 1 - length
            total = cost[start] + self._weight(back[start][1], piece)
            if total < cost[last + 1]:
                cost[last + 1], back[last + 1] = total, (start, piece)
        while ends < size:
            ends += 1
            self._fall_back(chunk, ends, cost, back)
        path, end = [], size
        while end:
            path.append(back[end])
            end = back[end][0]
        return path[::-1]

    def _shortest_path(self, chunk: str) -> tuple[int, ...]:
        """Ids along the best path through the lattice of one chunk."""
        path = (self.kind == _BPE and self._finite_path(chunk)) or self._lightest_path(chunk)
        ids: list[int] = []
        for at, (start, piece) in enumerate(path):
            if piece >= 0:
                ids.append(piece)
            elif self.fallback:
                end = path[at + 1][0] if at + 1 < len(path) else len(chunk)
                ids += [self.byte_ids[b] for b in chunk[start:end].encode()]
            else:
                ids.append(self.unknown)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; an empty text has none."""
        if self.form:
            text = unicodedata.normalize(self.form, text)
        if self.squeeze:
            text = " ".join(filter(None, text.split(" ")))
        if not text:
            return []
        ids: list[int] = []
        for chunk in self.chunks.findall((SPACE if self.prefix else "") + text.replace(" ", SPACE)):
            ids += self.path(chunk) if len(chunk) <= 40 else self._shortest_path(chunk)
        return ids

    def decode(self, ids) -> str:
        """The text of ids: exact but for ``▁``, which reads as a space."""
        text = b"".join([self.output[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, once per process."""
    return PieceTransducer(model)


def read_model(path: str) -> bytes:
    """A model file's content, read where the job is started and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ids, n_tokens and ``exact``.

    ``exact`` tells whether decoding gives the text again; only ``▁`` in a text, a
    normaliser or squeezed spaces prevent that.  A null text has null ids, 0 tokens and
    is exact.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = transducer(model)
        for batch in in_slices(batches):
            found = batch.column("text").to_pylist()
            ids = [None if text is None else compiled.encode(text) for text in found]
            exact = [i is None or compiled.decode(i) == text for i, text in zip(ids, found)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())], ["id", "ids", "exact"])
        compiled.path.cache_clear()
        give_back_memory()

    small_batches(docs.sparkSession)
    schema = f"id {dict(texts.dtypes)['id']}, ids array<int>, exact boolean"
    encoded = texts.mapInArrow(encode, schema).withColumnRenamed("id", id_column)
    return encoded.withColumn("n_tokens", F.coalesce(F.size("ids"), F.lit(0)).cast("bigint"))


def decode_ids(encoded: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Per row of ``encoded``: id and text.  Null ids have a null text."""
    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [None if ids is None else transducer(model).decode(ids) for ids in frame["ids"]]
            yield pd.DataFrame({"id": frame["id"].to_numpy(), "text": texts})

    return rows.mapInPandas(decode, f"id {dict(rows.dtypes)['id']}, text string").withColumnRenamed("id", id_column)


def default_model() -> bytes:
    """The byte-pair model in ``TOKENIZER_DIR``."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def run_piece_encoding(spark, folder: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives the text again."""
    return encode_texts(read_table(spark, folder, "documents"), default_model())
