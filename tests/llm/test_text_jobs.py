"""The jobs that read whole tables: digests, counts and flags against plain
versions of their rules, and the corpus pipeline from end to end. All texts,
numbers and addresses below are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from wearframe.llm import decontamination, packing, personal_data, repeated_passages

WORDS = [f"word{i}" for i in range(900)]
PIECES = ["a.b+c@mail.example.org", "x@y", "me@example.org.", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "5500 0000 0000 0004 7", "+1 (202) 555-0143", "+44 20 7946 0958 ", "+1 2", "é", "𝒳", "\n", "12"]
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with small tables, and its document texts by id."""
    rng = random.Random(11)
    texts = [None, "", " \n ", "one", "One", "Word1, word2"]
    for _ in range(40):
        own = rng.choices(WORDS, k=rng.randrange(30, 120))
        texts += [" ".join(own), " ".join([*own[:-1], "Other"]), " ".join(rng.choices(WORDS, k=20) + own[:rng.randrange(10, 30)])]
        texts.append(" ".join(rng.choices(PIECES + WORDS[:9], k=30)))
    texts = dict(enumerate(texts, 3))
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    # Every fourth text counts as bad; texts of all kinds are among them.
    labels = [(i, int(i % 4 > 0), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(10, texts[9]), (9, " ".join(texts[13].split()[:20])), (8, None), (7, "ONE")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def test_benchmark_overlap(spark, tables):
    folder, texts, items = tables
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {}
    for doc, text in texts.items():
        words, hit, found = re.findall(pattern, (text or "").lower()), set(), set()
        for item, other in items:
            own = re.findall(pattern, (other or "").lower())
            size = min(13, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} - {()}
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        expected[doc] = (len(words), len(hit), len(found), sha256(",".join(sorted(found))), 0 < len(words) <= 20 * len(hit))
    rows = decontamination.benchmark_overlap(spark, folder).collect()
    assert len(rows) == len(texts) and sum(r.contaminated for r in rows) > 3
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == expected


def test_repeated_passages_digest(spark, tables):
    folder, texts, _ = tables
    seen, expected = set(), {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 13)}
        seen.update(windows)
        expected[doc] = (len(words), len(gone), sha256(" ".join(w for i, w in enumerate(words) if i not in gone)))
    rows = repeated_passages.repeated_passages(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected


def test_personal_data_digest(spark, tables):
    folder, texts, _ = tables
    expected = {}
    for doc, text in texts.items():
        spans = {k: [m.span() for m in re.finditer(p, text or "") if is_valid(k, m[0])] for k, p in KINDS.items()}
        joined = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        expected[doc] = (*(len(found) for found in spans.values()), sha256(joined))
    rows = personal_data.personal_data_by_document(spark, folder).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows} == expected
    assert all(sum(e[i] for e in expected.values()) > 5 for i in range(4))


def test_packed_documents_digest(spark, tables):
    from tokenizers import Tokenizer

    folder, texts, _ = tables
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {doc: exact.encode(t or "", add_special_tokens=False).ids + [1] for doc, t in texts.items()}
    rows = packing.packed_documents(spark, folder).collect()
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[r.doc_id]))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def first_of_each_group(texts: dict[int, str | None]) -> set[int]:
    """Ids that are the smallest among all they reach by links of similarity 0.8."""
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        size = min(5, len(words))
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    least, changed = {doc: doc for doc in sets}, True
    while changed:
        changed = False
        for a, b in links:
            changed |= least[a] != least[b]
            least[a] = least[b] = min(least[a], least[b])
    return set(least.values())


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, tables, monkeypatch):
    folder, texts, items = tables
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = set()
    for _, text in items:
        words = re.findall(pattern, (text or "").lower())
        windows |= {tuple(words[i:i + min(13, len(words))]) for i in range(max(1, len(words) - 12))} - {()}
    clean = set()
    for doc, text in texts.items():
        words, hit = re.findall(pattern, (text or "").lower()), set()
        for size in {len(w) for w in windows}:
            hit.update(k for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows for k in range(i, i + size))
        if not hit or 20 * len(hit) < len(words):
            clean.add(doc)
    # Labels of these texts mean nothing, so every score is enough.
    monkeypatch.setattr(corpus_pipeline, "LEAST_QUALITY", 0.0)
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed == first_of_each_group(texts) & clean and len(packed) < len(texts) - 40


def test_pipeline_stages_with_missing_and_repeated_ids(spark, tables):
    folder = tables[0]
    rows = [(None, "one two three", None, None), (None, None, None, None), (5, "four five six", "en", 1), (5, "four five six", "en", 1)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{folder}/documents.parquet").schema)
    for name, stage in corpus_pipeline.STAGES[1:3]:
        assert [r.doc_id for r in stage(spark, docs, folder).collect()] == [5, 5], name
    stages = dict(corpus_pipeline.STAGES)
    assert {r.doc_id for r in stages["quality"](spark, docs, folder).collect()} <= {5}
    assert stages["personal_data"](spark, docs, folder).count() == 4
    assert stages["packing"](spark, docs, folder).count() == 4


def test_pipeline_of_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
