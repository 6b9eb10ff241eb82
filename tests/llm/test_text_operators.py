"""Each text operator against a plain version of its rule, on small rows that
the tests build. All texts, numbers and addresses below are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from wearframe.llm import (
    components, decontamination, fixity, language, near_duplicates, packing, personal_data, quality,
    repeated_passages, similar_embeddings, toxicity,
)

DOCS = "doc_id long, text string, digest string, block string"


def make_docs(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def random_words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Originals, exact and near copies, a shared passage, and odd texts."""
    rng = random.Random(5)
    shared = random_words(rng, 40)
    texts = [None, "", "   ", "one", "one", "two words", "é ü " * 9]
    for _ in range(12):
        base = random_words(rng, rng.randrange(60, 200))
        texts += [" ".join(base), " ".join(base)]
        for edits in (1, 2, 4, 8):
            other = list(base)
            for _ in range(edits):
                other[rng.randrange(len(other))] = f"e{rng.randrange(30)}"
            texts.append(" ".join(other))
        texts.append(" ".join(random_words(rng, 30) + shared + random_words(rng, 30)))
    texts.append(" ".join(random_words(rng, 20_000)))
    return texts


def smallest_reachable(n, links):
    of = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


@pytest.mark.parametrize("list_rows", [1000, 3])
def test_near_duplicates(spark, corpus, monkeypatch, list_rows):
    monkeypatch.setattr(near_duplicates, "LIST_ROWS", list_rows)
    sets = []
    for t in corpus:
        words = (t or "").lower().split()
        n = min(4, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, smallest_reachable(len(sets), links)))}
    rows = near_duplicates.near_duplicate_components(make_docs(spark, corpus), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert len(rows) == len(corpus)


def test_repeated_passages(spark, corpus):
    seen, expected = set(), {}
    for i, t in enumerate(corpus):
        words = (t or "").split()
        windows = [tuple(words[j:j + 13]) for j in range(len(words) - 12)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 13)}
        seen.update(windows)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    rows = repeated_passages.remove_repeated_passages(make_docs(spark, corpus)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected


def hits_by_rule(text, items, window=13):
    """Words, hit positions and items found, by comparing every window with every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, other in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), other or ""))
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found, key=lambda i: (i is None, i or 0))


# With 64 bits the filters let every shingle pass, as for a very large benchmark.
@pytest.mark.parametrize("filter_bits", [1 << 26, 64])
def test_benchmark_passages(spark, corpus, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(8)
    texts = corpus + ["a b a b a b a b a b a b a b a b", "One, TWO one two one!", "É one é"]
    items = [(1, " ".join(corpus[7].split()[3:40])), (2, "One"), (3, None), (4, "..."), (5, "TWO, words!"),
             (6, "no such words here"), (7, "one two one"), (None, "é ü é ü"), (8, "b a b a b a b a b a b a b a b"), (9, "One")]
    for i in range(40):
        one, other = (t.split() for t in rng.choices(corpus[7:], k=2))
        items.append((100 + i, " ".join(one[i:i + rng.randrange(5, 30)] + other[:rng.randrange(30)])))
    rows = decontamination.find_benchmark_passages(
        make_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == {
        i: hits_by_rule(t, items) for i, t in enumerate(texts)}


def test_benchmark_items_and_documents_without_an_id(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one"), (None, "two"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one"), (3, "two"), (2, "two")], "item_id long, text string")
    rows = decontamination.find_benchmark_passages(docs, items).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=str) == [
        (1, 1, 1, [None]), (1, 2, 2, [2, 3, None]), (None, 0, 0, []), (None, 1, 1, [2, 3])]


def test_personal_data(spark):
    text = "mail: a.b@c.example.org, ip 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111 not 4111 1111 1111 1112; " \
           "call +1 (202) 555-0143. IBAN GB82 WEST 1234 5698 7654 32 é 123-45-6789; ssn 123-45-6789"
    docs = make_docs(spark, [text, None, "", "7" * 50_000, "a" * 50_000 + "@"])
    rows = docs.select("doc_id", personal_data.personal_spans(docs.text).alias("s")).orderBy("doc_id").collect()
    kinds = [(s.kind, text[s.start:s.end].strip()) for s in rows[0].s]
    assert kinds == [("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (202) 555-0143"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]
    assert all(not r.s for r in rows[1:])
    masked = personal_data.mask_personal_data(docs).orderBy("doc_id").collect()
    assert "[EMAIL]" in masked[0].text and "4111 1111 1111 1111 " not in masked[0].text and masked[1].text is None
    assert masked[0].digest == "x" and masked[3].text == "7" * 50_000


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers from public documentation and made-up reference codes.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"
    texts = [f"{german} BIC: COBADEFF", f"IBAN {german} {british} 77 {norwegian} X", f"REF DE12 3456 {german} OK",
             f"AB12 3456 7890 {norwegian}", f"{german[:-1]}1 BIC", f"{german}00"]
    docs = make_docs(spark, texts)
    rows = docs.select("text", personal_data.personal_spans(docs.text).alias("s")).orderBy("doc_id").collect()
    found = [[r.text[s.start:s.end] for s in r.s if s.kind == "iban"] for r in rows]
    assert found == [[german], [german, british, norwegian], [german], [norwegian], [], []]
    masked = personal_data.mask_personal_data(docs).orderBy("doc_id").first().text
    assert masked == "[IBAN] BIC: COBADEFF"


def test_packing_round_trip(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(path)
    texts = corpus + ["a <|endoftext|> b"]
    rows = packing.pack_documents(make_docs(spark, texts), path, window=64).collect()
    ids = {i: b"" for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(ids[r.doc_id]) == 4 * r.start
        ids[r.doc_id] += r.ids
    for i, t in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == exact.encode(t or "", add_special_tokens=False).ids + [1]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    padding = sum(64 - n for n in ends.values() if n & (n - 1))
    assert max(ends.values()) <= 64 and padding < 0.02 * sum(ends.values())


def test_best_fit_takes_the_tightest_window():
    groups = packing.best_fit_decreasing([7, 6, 4, 3, 10, 0 + 1], 10)
    assert sorted(sorted(g) for g in groups) == [[0, 3], [1, 2], [4], [5]]


def test_similar_embeddings(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 64))
    near = base[:30] + rng.normal(size=(30, 64)) * 0.2
    crowd = base[:1] + rng.normal(size=(80, 64)) * 0.1
    values = [v.tolist() for v in np.concatenate([base, near, crowd, base[:5] * 3])]
    values += [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [1.0] * 63]
    unit = np.array([v for v in values[:-6]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    parts = smallest_reachable(len(values), list(zip(*np.nonzero(linked))))
    monkeypatch.setattr(similar_embeddings, "CELL_ROWS", 20)
    rows = similar_embeddings.similar_embeddings(
        spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")).collect()
    assert len(rows) == len(values)
    n_links = {r.vec_id: r.n_links for r in rows}
    assert sum(n_links.values()) >= 0.9 * linked.sum()
    assert all(n_links[i] <= n for i, n in enumerate(linked.sum(1)))
    assert np.mean([r.component_id == parts[r.vec_id] for r in rows]) > 0.95
    assert all(r.n_links == 0 and r.kept for r in rows if r.vec_id >= len(values) - 6)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (101, 100)], "a long, b long")
    rows = components.connected_components(links).collect()
    assert {r.id: r.component_id for r in rows} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_fixity_audit_names_every_damaged_record(spark):
    rows = [(f"a{i % 3}", 70_000 * (i // 3), bytes([i % 251]) * 50) for i in range(300)]
    other = [r for i, r in enumerate(rows) if i != 10]
    other[100] = (other[100][0], other[100][1], b"damaged")
    other.append(("a9", 0, None))
    schema = "archive string, offset long, content binary"
    a, b = spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)
    found = {(r.archive, r.offset, r.status) for r in fixity.locate_corruption(a, b).collect()}
    assert found == {(rows[10][0], rows[10][1], "missing"), (other[100][0], other[100][1], "changed"), ("a9", 0, "extra")}
    assert fixity.locate_corruption(a, a).count() == 0


def test_language_backs_off_to_ngrams():
    model = language.LanguageModel(["the cat and the dog", "der Hund und die Katze"] * 3, ["en", "de"] * 3)
    langs, scores = model.scorer()(["the dogs", "Hunde und", None, "", "12 ² !", "qqqq"])
    assert langs[:5] == ["en", "de", "und", "und", "und"] and all(0 <= s <= 1 for s in scores)
    assert language.LanguageModel([], []).scorer()(["text"]) == (["und"], [0.0])


def test_a_rare_language_keeps_its_words():
    # Made-up words: 60,000 of a common language, each seen twice, and a few of a rare one.
    common = " ".join(f"{a}{b}{c}{d}q" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop" for c in "abcdefghijklmnop" for d in "abcdefghijklmno")
    model = language.LanguageModel([common, common, "zuzu vava"], ["xx", "xx", "yy"])
    assert all(w in model.words.rows for w in ("zuzu", "vava", "aaaaq"))
    assert model.scorer()(["zuzu", "abcdq"])[0] == ["yy", "xx"]


def test_classifiers_learn_held_out_texts():
    rng = random.Random(3)
    texts, bad = [], []
    for i in range(2400):
        words = random_words(rng, rng.randrange(20, 120), 800)
        bad.append(i % 3 == 0)
        if bad[-1]:
            words[rng.randrange(len(words))] = "grumbl" + rng.choice(["er", "ing", "ed", "y", "o", "ish", "ers"])
        texts.append(" ".join(words))
    bad = np.array(bad, dtype=float)
    scores = toxicity.SubwordBagModel().fit(texts[:1800], bad[:1800]).scorer()(texts[1800:] + [None, ""])
    assert np.mean((scores[:600] >= 0.3) == bad[1800:]) > 0.9 and np.isfinite(scores).all()
    shouted = [re.sub("w", "!W", t) if b else t for t, b in zip(texts, bad)]
    scores = quality.AttentionModel().fit(shouted[:1800], 1 - bad[:1800]).scorer()(shouted[1800:] + [None, ""])
    assert np.mean((scores[:600] >= 0.3) == 1 - bad[1800:]) > 0.95 and np.isfinite(scores).all()
    assert quality.AttentionModel().fit([], np.zeros(0)).scorer()(["x"]).tolist() == [1.0]


def test_toxicity_reads_long_words_to_their_end():
    rng = random.Random(4)
    # Made-up insults and harmless words.
    texts = [" ".join(random_words(rng, 9) + [("blorgface", "sunflower")[i % 2]]) for i in range(600)]
    score = toxicity.SubwordBagModel().fit(texts, np.arange(600) % 2 == 0).scorer()
    for start in ("one_two_three_four_five_six_", "这是一个没有空格的长句子", "donaudampfschifffahrts"):
        rude, kind = score([start + "blorgface", start + "sunflower"])
        assert rude > 0.5 > kind, start


def test_toxicity_does_not_depend_on_where_a_phrase_stands():
    rng = random.Random(6)
    # Made-up insults and harmless words.
    texts = [" ".join(random_words(rng, 9) + [("blorgface", "sunflower")[i % 2]] * 3) for i in range(600)]
    score = toxicity.SubwordBagModel().fit(texts, np.arange(600) % 2 == 0).scorer()
    scores = score([" ".join(["w1"] * n + ["blorgface"] * 4 + ["w1"] * (40 - n)) for n in range(41)])
    assert np.ptp(scores) < 1e-9


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_passages(none, empty).count() == 0
    assert similar_embeddings.similar_embeddings(
        spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_quality_tells_fluent_texts_apart_by_their_words():
    # Made-up words: both kinds share style, punctuation and most words.
    rng = random.Random(3)

    def text(good):
        own = "clear" if good else "empty"
        words = [f"{own}{rng.randrange(200)}" if rng.random() < 0.2 else f"common{rng.randrange(300)}" for _ in range(150)]
        return " ".join(w.capitalize() + "," if i % 9 == 0 else w for i, w in enumerate(words)) + "."

    labels = np.array([i % 3 > 0 for i in range(600)], dtype=float)
    texts = [text(g) for g in labels]
    score = quality.AttentionModel().fit(texts[:400], labels[:400]).scorer()
    assert ((score(texts[400:]) >= 0.5) == labels[400:]).mean() > 0.95
    assert np.isfinite(score([None, "", " ", "word " * 50_000])).all()
