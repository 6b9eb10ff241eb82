"""Tell the language of a text, word by word.

A word that was seen in training scores by its log frequency in each language.
An unseen word falls back to its character n-grams, the longest first, until one
length has known n-grams. A text is the sum of its words.

Defined results for odd input: a null text, or one without a letter, is ``und``
with score 0; repeated rows get equal results; with no training text every
document is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe.llm.labelled import fit_sample, fold
from wearframe.sources.tables import read_table

UNKNOWN = "und"
#: Character n-grams to fall back to, in this order.
BACKOFF = (5, 4, 3, 2, 1)
#: Words whose scores a worker remembers.
CACHED_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str, n: int) -> list[str]:
    padded = f"<{word}>" if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


class Frequencies:
    """Log frequencies in each language of everything that was counted: one row of a
    small-number table for each entry, however rare its language."""

    def __init__(self, counts: dict[str, Counter], languages: list[str]):
        entries = sorted(set().union(*counts.values()))
        self.rows = {entry: i for i, entry in enumerate(entries)}
        seen = np.array([[counts[lang][e] for lang in languages] for e in entries], dtype=np.float64)
        seen = seen.reshape(len(entries), len(languages))
        self.table = np.log((seen + 0.5) / (seen.sum(axis=0) + len(entries))).astype(np.float32)

    def get(self, entry: str) -> np.ndarray | None:
        row = self.rows.get(entry)
        return None if row is None else self.table[row]


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        counts = {lang: Counter() for lang in self.languages}
        for text, lang in zip(texts, languages):
            counts[lang].update(_WORD.findall(text.lower()))
        self.words = Frequencies(counts, self.languages)
        self.by_length = {}
        for n in BACKOFF:
            of_grams = {lang: Counter() for lang in self.languages}
            for lang, seen in counts.items():
                for word, k in seen.items():
                    for g in _grams(word, n):
                        of_grams[lang][g] += k
            self.by_length[n] = Frequencies(of_grams, self.languages)

    def word(self, word: str) -> np.ndarray:
        """A log score for each language."""
        known = self.words.get(word)
        if known is not None:
            return known
        for n in BACKOFF:
            found = [v for v in map(self.by_length[n].get, _grams(word, n)) if v is not None]
            if found:
                return np.mean(found, axis=0, dtype=np.float64)
        return np.zeros(len(self.languages))

    def scorer(self):
        """A function from texts to (languages, scores) that remembers words."""
        cache: dict[str, np.ndarray] = {}

        def score(texts: list[str | None]) -> tuple[list[str], list[float]]:
            found = [_WORD.findall(t.lower()) if t else [] for t in texts]
            ends = np.cumsum([0, *map(len, found)])
            code, unique = pd.factorize(np.array([w for ws in found for w in ws], dtype=object))
            if len(cache) > CACHED_WORDS:
                cache.clear()
            for w in unique:
                if w not in cache:
                    # Superscript digits and the like pass the pattern but are no letters.
                    cache[w] = np.append(self.word(w), 1.0) if any(map(str.isalpha, w)) else None
            none = np.zeros(len(self.languages) + 1)
            table = np.array([none if cache[w] is None else cache[w] for w in unique]).reshape(len(unique), len(none))
            langs, scores = [], []
            for a, b in zip(ends[:-1], ends[1:]):
                total = table[code[a:b]].sum(axis=0) if b > a else none
                if not total[-1] or not self.languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                odds = np.exp(total[:-1] - total[:-1].max())
                best = int(odds.argmax())
                langs.append(self.languages[best])
                scores.append(float(odds[best] / odds.sum()))
            return langs, scores

        return score


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = shared.value.scorer()
        for batch in batches:
            langs, scores = score(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": langs, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids;
    ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    sample = fit_sample(docs, docs, "lang", fold(F.col("_id"), 4) != 2)
    model = LanguageModel(sample["text"].tolist(), sample["label"].tolist())
    return predict_language(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
