"""Judge the quality of a text by its most telling passages.

A text is cut into passages and every passage is encoded by its mix of
characters, the repetition of its words, and what its words and pairs of words
told about the labels of other documents. Gated attention, learned from document
labels alone, weighs the passages; a linear layer scores the weighted mean. Encoder,
attention and score are trained together in numpy.

Defined results for odd input: null and empty texts count as one empty passage;
very long texts are scored whole; repeated rows get equal scores; without labels
of both kinds every score is the share of good labels (1 without any, so that a
filter keeps everything).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe.llm.labelled import fit_sample, fold
from wearframe.llm.toxicity import logistic_fit, score_texts
from wearframe.sources.tables import read_table

PASSAGE_WORDS = 100
HIDDEN, ATTENTION = 24, 12
#: Words and pairs of words share this many places in the table of evidence.
PLACES = 1 << 18


def _character_classes() -> np.ndarray:
    """A class for every byte: each ASCII sign its own, digits, lower case,
    upper case, white space, line ends and bytes of other letters one each."""
    table = np.zeros(256, dtype=np.int64)
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[signs] = np.arange(len(signs)) + 6
    for i, group in enumerate(("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " \t", "\n\r")):
        table[[ord(c) for c in group]] = i + 1
    return table


_CLASS = _character_classes()
_CLASSES = int(_CLASS.max()) + 1
FEATURES = _CLASSES + 9
_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum() and b != 32)


def word_places(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The place of every word between blanks, and of every pair of neighbours.
    Upper case and signs make no difference."""
    words = (text or "").encode("utf-8", "replace").lower().translate(None, _SIGNS).split(b" ")
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ codes[1:]
    return tuple(((c ^ c >> np.uint64(32)) % np.uint64(PLACES)).astype(np.int64) for c in (codes, pairs))


def learn_evidence(texts: list[str], good: np.ndarray, doubt: float = 4.0) -> np.ndarray:
    """For each place, how much likelier its words are in good documents than in
    others, as a logarithm. Unseen words say nothing; ``doubt`` documents with the
    usual mix of labels are added to every count, so rare ones say little."""
    held = np.zeros((2, PLACES))
    for text, label in zip(texts, good):
        held[int(label), np.unique(np.concatenate(word_places(text)))] += 1
    total = np.array([[(good == 0).sum()], [(good == 1).sum()]])
    if not total.all():
        return np.zeros(PLACES, dtype=np.float32)
    bad, fine = np.log(held / total + doubt / len(good))
    return (fine - bad).astype(np.float32)


def encode_passages(text: str | None, evidence: np.ndarray) -> np.ndarray:
    """One row of features per passage."""
    of_word, of_pair = (evidence[places] for places in word_places(text))
    lines = (text or "").split("\n")
    words = (text or "").encode("utf-8", "replace").split(b" ")
    repeated_lines = 1 - len(set(lines)) / len(lines)
    variety = len(set(words)) / len(words)
    rows = []
    for i in range(0, len(words), PASSAGE_WORDS):
        part = words[i:i + PASSAGE_WORDS]
        body = np.frombuffer(b" ".join(part), dtype=np.uint8)
        mix = np.bincount(_CLASS[body], minlength=_CLASSES) / max(1, len(body))
        told, paired = of_word[i:i + PASSAGE_WORDS], of_pair[i:i + PASSAGE_WORDS]
        rows.append(np.concatenate([np.sqrt(mix), [
            told.mean(), paired.sum() / len(part), (told > 1).mean(), (told < -1).mean(),
            len(set(part)) / len(part), min(len(body) / len(part), 40) / 10, np.log1p(len(words)) / 8,
            repeated_lines, variety]]))
    return np.array(rows, dtype=np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        shape = {"encode": (FEATURES, HIDDEN), "look": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                 "weigh": (ATTENTION, 1), "judge": (HIDDEN, 1)}
        self.weights = {k: rng.normal(0, s[0] ** -0.5, s) for k, s in shape.items()}
        self.weights |= {"encode_bias": np.zeros(HIDDEN), "judge_bias": np.zeros(1)}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.evidence = np.zeros(PLACES, dtype=np.float32)
        self.calibration = (1.0, 0.0)
        self.constant: float | None = None

    def _forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """``x`` holds the passages of all documents, one after another."""
        w = self.weights
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        e = np.exp(np.clip((look * gate) @ w["weigh"], -30, 30))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes, axis=0)
        z = np.add.reduceat(a * h, starts)
        return {"x": x, "h": h, "look": look, "gate": gate, "a": a, "z": z,
                "out": (z @ w["judge"] + w["judge_bias"])[:, 0]}

    def _gradients(self, f: dict[str, np.ndarray], y: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        d_out = (_sigmoid(f["out"]) - y)[:, None] / len(y)
        d_z = np.repeat(d_out @ w["judge"].T, sizes, axis=0)
        of_mean = (d_z * np.repeat(f["z"], sizes, axis=0)).sum(1, keepdims=True)
        d_e = f["a"] * ((d_z * f["h"]).sum(1, keepdims=True) - of_mean)
        d_both = d_e @ w["weigh"].T
        d_look = d_both * f["gate"] * (1 - f["look"] ** 2)
        d_gate = d_both * f["look"] * f["gate"] * (1 - f["gate"])
        d_h = (f["a"] * d_z + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"judge": f["z"].T @ d_out, "judge_bias": d_out.sum(0), "weigh": (f["look"] * f["gate"]).T @ d_e,
                "look": f["h"].T @ d_look, "gate": f["h"].T @ d_gate, "encode": f["x"].T @ d_h,
                "encode_bias": d_h.sum(0)}

    def fit(self, texts: list[str], good: np.ndarray, rounds: int = 40, rate: float = 0.01) -> AttentionModel:
        if not 0 < good.sum() < len(good):
            self.constant = float(good.mean()) if len(good) else 1.0
            return self
        # Each half is read with what the other half taught: words of a document's own
        # label would look more certain here than they are in new documents.
        halves = [learn_evidence(texts[1 - i::2], good[1 - i::2]) for i in (0, 1)]
        bags = [encode_passages(t, halves[i % 2]) for i, t in enumerate(texts)]
        self.evidence = learn_evidence(texts, good)
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 0.02
        rng = np.random.default_rng(3)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), 128):
                pick = order[i:i + 128]
                sizes = np.array([len(bags[j]) for j in pick])
                f = self._forward(np.concatenate([bags[j] for j in pick]), np.cumsum(sizes) - sizes, sizes)
                step += 1
                for k, g in self._gradients(f, good[pick], sizes).items():
                    m, v = moments[k]
                    g = g + 1e-4 * self.weights[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g ** 2 - v)
                    self.weights[k] -= rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        raw = self._raw(bags)
        self.calibration = logistic_fit(raw, good)
        return self

    def _raw(self, bags: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(b) for b in bags])
        return self._forward(np.concatenate(bags), np.cumsum(sizes) - sizes, sizes)["out"]

    def scorer(self) -> Callable[[list[str | None]], np.ndarray]:
        """A function from whole texts to probabilities."""
        slope, offset = self.calibration

        def score(texts: list[str | None]) -> np.ndarray:
            if self.constant is not None or not texts:
                return np.full(len(texts), self.constant or 0.0)
            blocks = [self._raw([encode_passages(t, self.evidence) for t in texts[i:i + 256]]) for i in range(0, len(texts), 256)]
            return _sigmoid(slope * np.concatenate(blocks) + offset)

        return score


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Learn from the labels of four fifths of the ids."""
    sample = fit_sample(docs, labels, "quality", fold(F.col("_id"), 5) != 0)
    return AttentionModel().fit(sample["text"].tolist(), sample["label"].to_numpy(dtype=float))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good text; ``held_out`` marks the ids
    whose labels were not learned."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
