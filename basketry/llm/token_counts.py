"""Token counts of the sections of a document, from one encoding of its whole text.

Encoding each section by itself would count other tokens than the model sees.  Here the
whole text is encoded once, every token keeps its span, and spans are joined to the
sections they lie in.  A token that crosses a boundary goes, by ``rule``, to the section
that holds most of its bytes (``"most"``, the earlier one if equal) or in which it starts
(``"start"``).  The counts of a document's sections therefore add up to its tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import read_table

# The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space from this length on are encoded as a piece of their own.
LONG_BLANK = 10_000
_LONG_BLANK = re.compile(rf"\s{{{LONG_BLANK},}}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder and the length in bytes of every token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level rank file's content."""
    return _encoding(ranks)[0]


def default_ranks() -> bytes:
    """The byte-level rank file in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text.

    The encoder's pattern fails on some hundred thousand white-space characters in a row.
    Such a run is one piece but for its last character, which belongs to the word after it.
    """
    ids, at = [], 0
    for run in _LONG_BLANK.finditer(text) if len(text) > LONG_BLANK else ():
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def line_bounds(text: bytes) -> np.ndarray:
    """Starts of a text's lines, in bytes.  A line break belongs to the line it ends."""
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate(([0], starts[starts < len(text)]))


def attribute(lengths: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given token lengths and ascending section starts."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    owner = np.searchsorted(starts, begins, "right") - 1
    if rule == "most":
        last = np.searchsorted(starts, ends - 1, "right") - 1
        for token in np.flatnonzero(last > owner):
            cuts = np.concatenate(([begins[token]], starts[owner[token] + 1 : last[token] + 1], [ends[token]]))
            owner[token] += int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=len(starts))


def section_tokens(
    docs: DataFrame,
    ranks: bytes,
    rule: str = "most",
    bounds: Callable[[bytes], np.ndarray] = line_bounds,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per section: id, section (from 0), start and end in characters, n_tokens.

    ``bounds`` gives the section starts of a text in UTF-8 bytes, ascending from 0.  Null
    and empty texts have one empty section.  Repeated rows are each counted.
    """
    if rule not in ("most", "start"):
        raise ValueError("rule must be 'most' or 'start'")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, lengths = _encoding(ranks)
        for frame in frames:
            rows: dict[str, list] = {"at": [], "section": [], "start": [], "end": [], "n_tokens": []}
            for at, text in enumerate(frame["text"]):
                data = (text or "").encode()
                starts = bounds(data)
                # A character begins at every byte that does not continue one.
                chars = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
                rows["n_tokens"].append(attribute(lengths[np.array(encode(encoding, text or ""), np.int64)], starts, rule))
                rows["start"].append(chars[starts])
                rows["end"].append(chars[np.append(starts[1:], len(data))])
                rows["section"].append(np.arange(len(starts)))
                rows["at"].append(np.full(len(starts), at))
            if rows["at"]:
                out = pd.DataFrame({name: np.concatenate(parts) for name, parts in rows.items()})
                out.insert(0, "id", frame["id"].to_numpy()[out.pop("at")])
                yield out

    schema = f"id {dict(texts.dtypes)['id']}, section int, start bigint, end bigint, n_tokens bigint"
    return texts.mapInPandas(count, schema).withColumnRenamed("id", id_column)


def run_line_tokens(spark, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, folder, "documents"), default_ranks())
