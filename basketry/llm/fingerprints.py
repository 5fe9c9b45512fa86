"""Merkle fingerprints of documents, built from Spark SQL functions alone.

A text is a tree: sections (parted by blank lines) of paragraphs (lines) of pieces.  A piece
ends after a word whose last character is one of ``PIECE_ENDS``, so that an edit moves no
cut but its own.  A piece of more than ``LONG`` characters is split again, after every
character of a fixed class that all scripts have, with or without spaces.  Every node's digest covers its children's, up to the root: equal roots
mean equal texts, and following the digests that differ leads to what was edited.

A fingerprint is ``root:tree``.  The tree lists a short digest of every piece, with ``,``
between paragraphs and ``/`` between sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_ENDS = ".,;:!?|dn"
LONG = 64
#: Hexadecimal digits of a piece in the tree and of the root.
SHORT, ROOT = 6, 32

_SECTION, _PARAGRAPH, _PIECE = r"(?<=\n\n)(?=[^\n])", r"(?<=\n)(?=[^\n])", rf"(?<=[{PIECE_ENDS}] )"

# After a character whose last UTF-8 byte ends in the digit 2, about one in 16, in text that shows each byte as a character.
_RUN = r"(?<=[\x222BRbr\x82\x92\xa2\xb2])(?![\x80-\xbf]|\z)"


def _split_long(piece: Column) -> Column:
    """The parts of a long piece; what has no character to end at is cut every ``LONG`` bytes."""
    runs = F.split(F.decode(F.encode(piece, "UTF-8"), "ISO-8859-1"), _RUN)
    even = lambda run: F.regexp_extract_all(run, F.lit(f"(?s).{{1,{LONG}}}"), F.lit(0))
    return F.flatten(F.transform(runs, lambda run: F.when(F.length(run) > LONG, even(run)).otherwise(F.array(run))))


def _digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def with_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column; a null text counts as empty."""
    paragraphs = lambda section: F.split(section, _PARAGRAPH)
    parts = lambda piece: F.when(F.length(piece) > LONG, _split_long(piece)).otherwise(F.array(piece))
    pieces = lambda paragraph: F.transform(F.flatten(F.transform(F.split(paragraph, _PIECE), parts)), lambda piece: F.sha2(piece, 256))
    tree = F.transform(F.split(F.coalesce(text_column, F.lit("")), _SECTION), lambda s: F.transform(paragraphs(s), pieces))
    held = max(docs.columns, key=len) + "_tree"  # no column of the table has this name
    root = _digest(F.transform(held, lambda s: _digest(F.transform(s, _digest))))
    short = lambda p: F.array_join(F.transform(p, lambda piece: F.left(piece, F.lit(SHORT))), "")
    listed = F.array_join(F.transform(held, lambda s: F.array_join(F.transform(s, short), ",")), "/")
    return docs.withColumn(held, tree).withColumn(name, F.concat_ws(":", F.left(root, F.lit(ROOT)), listed)).drop(held)


def _pieces(fingerprint: Column) -> Column:
    return F.regexp_extract_all(F.substring(fingerprint, ROOT + 2, 2**31 - 1), F.lit(f"[0-9a-f]{{{SHORT}}}"), F.lit(0))


def likeness(one: str, other: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1.

    1 for equal roots, else the distinct pieces both have, as a share of those that the
    richer one has.  Null if either is null.
    """
    a, b = _pieces(F.col(one)), _pieces(F.col(other))
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    same = F.left(one, F.lit(ROOT)) == F.left(other, F.lit(ROOT))
    return F.when(same, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def edited_paragraphs(one: str, other: str) -> Column:
    """Positions (section, paragraph), from 0, of the paragraphs of ``one`` that ``other`` lacks.

    Sections that occur unchanged in ``other`` are passed over as a whole.
    """
    tree = lambda c: F.split(F.substring(F.col(c), ROOT + 2, 2**31 - 1), "/")
    theirs = F.split(F.substring(F.col(other), ROOT + 2, 2**31 - 1), "[,/]")
    place = lambda s, p: F.struct(s.alias("section"), p.alias("paragraph"))
    within = lambda text, s: F.filter(
        F.transform(F.split(text, ","), lambda p, k: F.when(~F.array_contains(theirs, p), place(s, k))), lambda x: x.isNotNull()
    )
    none = F.array().cast("array<struct<section:int,paragraph:int>>")
    return F.flatten(F.transform(tree(one), lambda text, s: F.when(F.array_contains(tree(other), text), none).otherwise(within(text, s))))
