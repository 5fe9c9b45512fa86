"""Window matches against a plain search, and the spans that they map back to."""

from __future__ import annotations

import re

import pytest

from basketry.llm.decontamination import contamination, without_contaminated

ITEM = "What is the tallest mountain on the second planet from here? Olympus"
# Texts and items are invented.
ITEMS = [("7", ITEM), ("8", "short Answer"), ("9", None), ("10", "..."), ("11", ITEM)]
DOCS = [
    (1, "Ünrelated. what IS the tallest, mountain on the second planet FROM here and so on"),
    (2, "what is the tallest mountain on the second planet"),
    (3, "a short answer; another short-answer!"),
    (4, None),
    (5, ""),
    (6, "short " * 3000 + "answer"),
]


def _expected(text: str | None, window: int = 10) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    words, hit, items = split(text), set(), set()
    for item, own in ITEMS:
        own = split(own)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            part = own[k : k + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    items.add(item)
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("item_chars", [3_000_000, 30])
def test_hits_match_a_plain_search(spark, item_chars):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    found = contamination(docs, spark.createDataFrame(ITEMS, "item_id string, text string"), item_chars=item_chars).collect()
    texts = dict(DOCS)
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == _expected(texts[row.doc_id])
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found}
    assert spans[1] == ["what IS the tallest, mountain on the second planet FROM here"]
    assert spans[3] == ["short answer", "short-answer"]


def test_clean_rows_stay_as_they_are(spark):
    docs = spark.createDataFrame([(*r, "x") for r in DOCS], "doc_id bigint, text string, items string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    kept = without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]
    assert without_contaminated(docs, items.where("false")).count() == len(DOCS)
    assert contamination(docs.where("false"), items).count() == 0
