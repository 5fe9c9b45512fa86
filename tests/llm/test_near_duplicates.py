"""Near-duplicate components against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from basketry.llm.near_duplicates import near_duplicates, without_near_duplicates

SCHEMA = "doc_id bigint, text string"


def _texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Invented texts: edited copies of three stories, exact copies, and odd rows."""
    rng = random.Random(seed)
    stories = [[f"w{rng.randrange(10**6)}" for _ in range(80)] for _ in range(3)]
    rows: list[tuple[int | None, str | None]] = []
    for k in range(90):
        words = list(stories[k % 3])
        for _ in range(rng.randrange(5)):
            words[rng.randrange(80)] = f"x{rng.randrange(10**6)}"
        rows.append((1000 - k, " ".join(words)))
    odd = [None, "", " \n ", "Two words", "two  WORDS", "two words more", "a " * 300, "a a a a a", "lone"]
    return rows + [(2000 + k, text) for k, text in enumerate(odd)] + [(1, rows[4][1].upper()), rows[7]]


def _brute_force(rows, size: int, percent: int) -> dict[int, int]:
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if one and 100 * len(one & two) >= percent * len(one | two) and two and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    lowest: dict[int, int] = {}
    for (doc, _), r in zip(rows, root):
        lowest[r] = min(doc, lowest.get(r, doc))
    return {doc: lowest[r] for (doc, _), r in zip(rows, root)}


@pytest.mark.parametrize("block_chars", [16_000_000, 6_000])
def test_components_match_all_pairs(spark, block_chars):
    rows = _texts(5)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 0.8, block_chars=block_chars).collect()
    assert {r.doc_id: r.component_id for r in found} == _brute_force(rows, 4, 80)
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found}[2000] == 0


def test_one_row_of_each_group_stays(spark):
    rows = _texts(6)
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA + ", node string, count int")
    kept = without_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    expected = _brute_force(rows, 4, 80)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_empty_table_and_missing_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = near_duplicates(spark.createDataFrame([(None, "some words")], SCHEMA)).collect()
    assert row.kept
