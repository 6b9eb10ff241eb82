"""Ranked search against a plain version, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wearframe.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, k=10):
    terms = lambda text: TERM.findall((text or "").translate(UPPER))
    documents = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_all, length = len(documents), sum(sum(d.values()) for d in documents.values())
    holders = Counter(t for d in documents.values() for t in d)
    out = []
    for item, text in items:
        scores = []
        for i, d in documents.items():
            m = 25 + 75 * sum(d.values()) * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * holders[t] + 1)))
                        * (10**9 * d[t] // (1000 * d[t] + 8 * m)) for t in terms(text) if t in d)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("slice_bytes,block_bytes", [(10**7, 10**7), (700, 3000)])
def test_ranking_equals_a_plain_version(spark, slice_bytes, block_bytes):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(4000)] + ["Ünï", "X1", "日本"]
    text = lambda n: "".join(w + rng.choice([" ", "-", "\n", "_"]) for w in rng.choices(words, k=n))
    docs = [(i * 7 % 1201, text(rng.randrange(1, 80))) for i in range(1201)]
    docs += [(5000 + i, t) for i, t in enumerate([None, "", "...", docs[0][1], docs[0][1], text(9000), "W1" * 400])]
    items = [(i, text(rng.randrange(1, 40))) for i in range(25)] + [(90, None), (91, "?"), (92, "unseen"), (93, "w1 w1 W1")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int").repartition(3)
    found = search.rank_documents(frame, spark.createDataFrame(items, "item_id int, text string"), 10, slice_bytes, block_bytes)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items)


@pytest.mark.parametrize("short", [0, 1 / 32, 1])
def test_a_block_gives_the_same_result_whichever_lists_are_short(monkeypatch, short):
    monkeypatch.setattr(search, "SHORT_SHARE", short)
    monkeypatch.setattr(search, "FIRST_STRETCH", 16)
    rng = np.random.default_rng(4)
    for _ in range(30):
        total, lists = np.zeros(500, dtype=np.int64), []
        for size in rng.integers(1, 500, 7):
            at, scores = np.sort(rng.choice(500, size, replace=False)), rng.integers(1, 40, size)
            total[at] += scores
            lists.append((at, scores))
        best = search.Best(10)
        search.search_block(lists, np.arange(500) + 3, best)
        order = np.lexsort((np.arange(500), -total))[:10]
        assert best.doc_ids.tolist() == (order + 3).tolist() and best.scores.tolist() == total[order].tolist()


def test_odd_search_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (2, "c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (None, "a"), (7, "A, a")], "item_id long, text string")
    rows = [tuple(r) for r in search.rank_documents(docs, items).collect()]
    assert len(rows) == 6 and [r[2] for r in sorted(rows, key=str) if r[0] == 7 and r[1] == 1] == [None]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert search.rank_documents(none, items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
