"""Find toxic texts by the parts of their words.

A word is the mean of the vectors of its character n-grams, a passage is the
mean of its words (in a very short one, missing words count as neutral), and a linear softmax judges the passage. Vectors and softmax
are trained together. Misspelled insults share most n-grams with the ones seen
in training, so they score alike. Runs of letters that are much longer than a
word (compounds, words joined by underscores, clauses in scripts without spaces)
are cut into overlapping pieces that each count as a word. One insult in a long
text is enough: a document counts as its worst passage, wherever that starts.

Defined results for odd input: null and empty texts, and those without a word,
get the score of an empty passage; repeated rows get equal scores; without
labels of both kinds every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe.llm.labelled import fit_sample, fold
from wearframe.sources.tables import read_table

PASSAGE_WORDS = 12
BUCKETS = 1 << 16
DIMENSIONS = 12
GRAM_LENGTHS = (3, 4, 5, 6, 7)
#: Longer words are cut into pieces of so many bytes, each starting in the
#: middle of the one before, so every n-gram is whole in one of them.
PIECE_BYTES = 24
#: N-grams in fewer training documents say more about those documents than
#: about toxicity, and stay zero.
LEAST_DOCUMENTS = 4
#: Toxic and clean passages that one round of training looks at, of each.
PASSAGES_A_ROUND = 8_000
#: Words whose scores a worker remembers.
CACHED_WORDS = 400_000

_WORD = re.compile(r"\w+")


def word_pieces(word: str) -> list[bytes]:
    """The word with its ends marked, in pieces if it is long."""
    code = f"<{word}>".encode("utf-8", "surrogatepass")
    if len(code) <= PIECE_BYTES:
        return [code]
    step = PIECE_BYTES // 2
    return [code[i:i + PIECE_BYTES] for i in range(0, len(code) - step, step)]


def piece_buckets(code: bytes) -> list[int]:
    """Buckets of all character n-grams of a piece. Bucket 0 is kept free for
    padding."""
    grams = [code[i:i + n] for n in GRAM_LENGTHS for i in range(len(code) - n + 1)]
    return [zlib.crc32(g) % (BUCKETS - 1) + 1 for g in grams]


def _members(starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Where the members of some groups stand in an array that holds group
    after group."""
    n = sizes[groups]
    return np.repeat(starts[groups] - np.cumsum(n) + n, n) + np.arange(n.sum())


def split_texts(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of some texts, the words of all texts as positions
    in that list, and where each text starts and ends among them."""
    found = [_WORD.findall(t.lower()) if t else [] for t in texts]
    code, unique = pd.factorize(np.array([w for ws in found for w in ws], dtype=object))
    ends = np.cumsum([0, *map(len, found)])
    pieces = list(map(word_pieces, unique))
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    if len(sizes) and sizes.max() > 1:
        ends = np.concatenate([[0], np.cumsum(sizes[code])])[ends]
        code = _members(np.cumsum(sizes) - sizes, sizes, code)
    return list(chain.from_iterable(pieces)), code, ends


class WordGrams:
    """The n-gram buckets of many words, one word after another. The last word
    is padding."""

    def __init__(self, words: list[bytes]):
        buckets, sizes = array("H"), []
        for w in words:
            found = piece_buckets(w)
            buckets.extend(found)
            sizes.append(len(found))
        buckets.append(0)
        self.buckets = np.frombuffer(buckets, dtype=np.uint16)
        self.sizes = np.array([*sizes, 1])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def of(self, words: np.ndarray) -> np.ndarray:
        return self.buckets[_members(self.starts, self.sizes, words)]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _length(words: np.ndarray) -> np.ndarray:
    """What the sum over a passage is divided by."""
    return np.clip(words, PASSAGE_WORDS // 2, PASSAGE_WORDS)


def _sum_by(key: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each key from 0 to n - 1."""
    return np.stack([np.bincount(key, column, n) for column in rows.T], axis=1)


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset that turn a raw score into a probability."""
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = _sigmoid(a * x + b)
        w = p * (1 - p) + 1e-6
        h = np.array([[np.sum(w * x * x) + 1e-2, np.sum(w * x)], [np.sum(w * x), np.sum(w) + 1e-2]])
        step = np.linalg.solve(h, [np.sum((p - y) * x) + 1e-2 * (a - 1), np.sum(p - y)])
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return float(a), float(b)


class SubwordBagModel:
    """Subword vectors and a two-way softmax, trained together by gradient
    steps with a learning rate of their own for each vector."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rng = rng
        self.vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.vectors[0] = 0
        self.softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, dtype=np.float32)
        self.calibration = (1.0, 0.0)
        self.constant: float | None = None

    def fit(self, texts: list[str], toxic: np.ndarray, rounds: int = 8) -> SubwordBagModel:
        if not 0 < toxic.sum() < len(toxic):
            self.constant = float(toxic.mean()) if len(toxic) else 0.0
            return self
        # A fifth of the documents only turns raw scores into probabilities.
        apart = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), dtype=bool)
        judged, answers = [t for t, a in zip(texts, apart) if a] or texts, toxic[apart] if apart.any() else toxic
        texts, toxic = [t for t, a in zip(texts, apart) if not a], toxic[~apart]
        unique, code, ends = split_texts(texts)
        grams = WordGrams(unique)
        documents = np.zeros(BUCKETS, dtype=np.int32)
        for a, b in zip(ends[:-1], ends[1:]):
            documents[np.unique(grams.of(np.unique(code[a:b])))] += 1
        rare = documents < LEAST_DOCUMENTS
        self.vectors[rare] = 0
        grams.buckets[rare[grams.buckets]] = 0
        passages, owner = [], []
        for d, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            for i in range(a, b, PASSAGE_WORDS):
                row = np.full(PASSAGE_WORDS, len(unique))
                part = code[i:min(b, i + PASSAGE_WORDS)]
                row[:len(part)] = part
                passages.append(row)
                owner.append(d)
        passages, owner = np.array(passages), np.array(owner)
        label = toxic[owner]
        squares = [np.full(a.shape, 1e-6, dtype=np.float32) for a in (self.vectors[:, :1], self.softmax, self.bias)]
        lengths = _length((passages < len(unique)).sum(1))
        suspects, clean = np.flatnonzero(label > 0), np.flatnonzero(label == 0)

        def draw(rows: np.ndarray, n: int) -> np.ndarray:
            return self.rng.choice(rows, min(len(rows), n), replace=False)

        pick = np.concatenate([draw(suspects, PASSAGES_A_ROUND), draw(clean, PASSAGES_A_ROUND)])
        for _ in range(rounds):
            pick = self.rng.permutation(pick)
            for i in range(0, len(pick), 256):
                self._step(grams, passages[pick[i:i + 256]], label[pick[i:i + 256]], squares)
            # Of a toxic document only the passages that look worst are toxic;
            # of the clean ones those that look worst teach most.
            raw = self._raw(grams)[passages].sum(1) / lengths
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, owner, raw)
            top = worst[owner[suspects]]
            chosen = suspects[raw[suspects] >= top - 0.3 * np.abs(top)]
            hard = clean[np.argsort(-raw[clean], kind="stable")[:PASSAGES_A_ROUND // 2]]
            pick = np.concatenate([draw(chosen, PASSAGES_A_ROUND), hard, draw(clean, PASSAGES_A_ROUND // 2)])
        p = np.clip(self.scorer()(judged), 1e-12, 1 - 1e-12)
        self.calibration = logistic_fit(np.log(p / (1 - p)), answers)
        return self

    def _raw(self, grams: WordGrams) -> np.ndarray:
        """Each word's share in the difference of the two softmax inputs."""
        by_bucket = self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])
        return np.add.reduceat(by_bucket[grams.buckets], grams.starts) / grams.sizes

    def _step(self, grams, passages, label, squares, rate=0.2):
        n = len(grams.sizes) - 1
        used, back = np.unique(passages, return_inverse=True)
        back = back.reshape(passages.shape)
        of_word = grams.of(used)
        sizes = grams.sizes[used]
        size = sizes[:, None]
        word = np.add.reduceat(self.vectors[of_word], np.cumsum(sizes) - sizes) / size
        length = _length((passages < n).sum(1))[:, None]
        bag = word[back].sum(1) / length
        logits = bag @ self.softmax + self.bias
        logits -= logits.max(1, keepdims=True)
        p = np.exp(logits)
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(p)), label.astype(int)] -= 1
        to_bag = p @ self.softmax.T / length
        to_word = _sum_by(back.ravel(), np.repeat(to_bag, passages.shape[1], axis=0), len(word)) / size
        if used[-1] == n:
            to_word[-1] = 0
        buckets, where = np.unique(of_word, return_inverse=True)
        to_vector = _sum_by(where, np.repeat(to_word, sizes, axis=0), len(buckets))
        squares[0][buckets] += (to_vector ** 2).mean(1, keepdims=True)
        moved = rate * to_vector / np.sqrt(squares[0][buckets])
        moved[buckets == 0] = 0
        self.vectors[buckets] -= moved
        for a, g, s in ((self.softmax, bag.T @ p, squares[1]), (self.bias, p.sum(0), squares[2])):
            s += g ** 2
            a -= rate * g / np.sqrt(s)

    def scorer(self) -> Callable[[list[str | None]], np.ndarray]:
        """A function from whole texts to probabilities that remembers words."""
        by_bucket = (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).tolist()
        slope, offset = self.calibration
        cache: dict[bytes, float] = {}

        def score(texts: list[str | None]) -> np.ndarray:
            if self.constant is not None:
                return np.full(len(texts), self.constant)
            unique, code, ends = split_texts(texts)
            if len(cache) > CACHED_WORDS:
                cache.clear()
            for w in unique:
                if w not in cache:
                    found = piece_buckets(w)
                    cache[w] = sum(map(by_bucket.__getitem__, found)) / len(found)
            raw = np.array([cache[w] for w in unique])[code] if len(code) else np.zeros(0)
            out = np.zeros(len(texts))
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                if b > a:
                    n = min(b - a, PASSAGE_WORDS)
                    total = np.cumsum(np.append(0.0, raw[a:b]))
                    out[i] = (total[n:] - total[:-n]).max() / _length(n)
            return _sigmoid(slope * out + offset)

        return score


def score_texts(docs: DataFrame, model) -> DataFrame:
    """doc_id and score of every document. ``model.scorer()`` gives a function
    from a list of texts to scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = shared.value.scorer()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score(batch["text"].tolist())})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of three
    quarters of the ids; ``held_out`` marks the others."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    sample = fit_sample(docs, labels, "toxic", fold(F.col("_id"), 4) != 2)
    model = SubwordBagModel().fit(sample["text"].tolist(), sample["label"].to_numpy(dtype=float))
    return score_texts(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
