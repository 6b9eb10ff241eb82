"""Remove passages that an earlier document already holds.

A word goes when a window of consecutive words around it also starts in a
document with a smaller id. The search works by fixed-block anchors: every
document is cut into non-overlapping reference blocks of half a window, so each
window holds at least one, and every run of that length in every other document
probes them. Only around the hits are whole windows compared, and windows that
follow each other join into one maximal repeat.

Windows are judged on the input, so the result does not depend on order. Codes
of 64 bits stand for windows. Defined results for odd input: null and empty
texts have no words; texts shorter than a window keep all words; repeated rows
of one id never remove each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wearframe.llm.exchange import by_owner, in_blocks, owner_of, run_codes, word_codes
from wearframe.sources.tables import read_table


def _spread(hits: np.ndarray, n: int) -> np.ndarray:
    """Positions covered by runs of ``n`` that start at the hits. The result
    is ``n - 1`` longer than ``hits``."""
    if not len(hits):
        return np.zeros(0, dtype=bool)
    ends = np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(hits)])
    at = np.arange(len(hits) + n - 1)
    return ends[np.minimum(at + 1, len(hits))] > ends[np.maximum(at + 1 - n, 0)]


def _windows_around(hits: np.ndarray, anchor: int, window: int) -> np.ndarray:
    """Starts of windows that hold a hit run of ``anchor`` words."""
    runs = window - anchor + 1
    ends = np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(hits)])
    return np.flatnonzero(ends[runs:] > ends[:-runs]) if len(hits) >= runs else np.zeros(0, dtype=np.int64)


def _packed(codes: np.ndarray) -> np.ndarray:
    return codes.astype("<u8").tobytes()


def _joined(parts: pd.Series, kind: str) -> np.ndarray:
    return np.concatenate([*(np.frombuffer(p, dtype=kind) for p in parts), np.zeros(0, dtype=kind)])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the kept words as text."""
    anchor = (window + 1) // 2
    blocks = in_blocks(docs)
    owners = blocks.owners

    def ask(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        runs = [run_codes(c, anchor) for c in word_codes(docs["text"].tolist(), lower=False)[1]]
        codes, counts = np.unique(np.concatenate([np.unique(r) for r in runs]), return_counts=True)
        is_block = np.zeros(len(codes), dtype=bool)
        is_block[np.searchsorted(codes, np.concatenate([r[::anchor] for r in runs]))] = True
        # In how many documents of the block a run is found (two stand for more),
        # and whether it is a reference block in one of them.
        flags = (np.minimum(counts, 2) + 4 * is_block).astype("u1")
        # 32 bits within an owner are enough here: whole windows are compared later.
        return pd.DataFrame([(o, key[0], codes[i].astype("<u4").tobytes(), flags[i].tobytes())
                             for o, i in by_owner(codes, owners)], columns=["owner", "block", "codes", "flags"])

    def match(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        codes = [np.frombuffer(c, dtype="<u4") for c in asked["codes"]]
        flags = _joined(asked["flags"], "u1")
        unique, at = np.unique(np.concatenate(codes), return_inverse=True)
        hit = (np.bincount(at, flags & 3) >= 2) & (np.bincount(at, flags >> 2) >= 1)
        parts = np.split(hit[at], np.cumsum([len(c) for c in codes])[:-1])
        return pd.DataFrame([(b, key[0], c[h].tobytes()) for b, c, h in zip(asked["block"], codes, parts) if h.any()],
                            columns=["block", "owner", "codes"])

    def extend(key: tuple, docs: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        table = np.sort(np.concatenate([np.frombuffer(c, dtype="<u4").astype(np.uint64) | np.uint64(o << 32)
                                        for o, c in zip(hits["owner"], hits["codes"])] or [np.zeros(0, np.uint64)]))
        found, first = [], []
        if len(table) and len(docs):
            for doc, codes in zip(docs["doc_id"].tolist(), word_codes(docs["text"].tolist(), lower=False)[1]):
                runs = run_codes(codes, anchor)
                short = owner_of(runs, owners).astype(np.uint64) << np.uint64(32) | runs & np.uint64(0xFFFFFFFF)
                hit = table[np.minimum(np.searchsorted(table, short), len(table) - 1)] == short
                own = np.unique(run_codes(codes, window)[_windows_around(hit, anchor, window)])
                found.append(own)
                first.append(np.full(len(own), doc, dtype=np.int64))
        codes, at = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_inverse=True)
        least = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(least, at, np.concatenate([*first, np.zeros(0, np.int64)]))
        return pd.DataFrame([(o, key[0], _packed(codes[i]), least[i].tobytes()) for o, i in by_owner(codes, owners)],
                            columns=["owner", "block", "codes", "docs"])

    def first_holder(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        codes, docs = _joined(asked["codes"], "<u8"), _joined(asked["docs"], "<i8")
        unique, at = np.unique(codes, return_inverse=True)
        least = np.full(len(unique), np.iinfo(np.int64).max)
        np.minimum.at(least, at, docs)
        earlier, cut = least[at] < docs, np.cumsum([len(c) // 8 for c in asked["codes"]])[:-1]
        return pd.DataFrame([(b, _packed(c[e]), m[e].tobytes()) for b, c, e, m in zip(
            asked["block"], np.split(codes, cut), np.split(earlier, cut), np.split(least[at], cut)) if e.any()],
            columns=["block", "codes", "docs"])

    def remove(key: tuple, docs: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        words, codes = word_codes(docs["text"].tolist(), lower=False)
        ids = docs["doc_id"].to_numpy(dtype=np.int64)
        runs = [run_codes(c, window) for c in codes]
        lengths = [len(r) for r in runs]
        # The smallest holder of each window, in this block and in the others.
        other, least_other = _joined(earlier["codes"], "<u8"), _joined(earlier["docs"], "<i8")
        unique, at = np.unique(np.concatenate([*runs, other]), return_inverse=True)
        least = np.full(len(unique), np.iinfo(np.int64).max)
        np.minimum.at(least, at, np.concatenate([np.repeat(ids, lengths), least_other]))
        repeated = np.split(least[at[:sum(lengths)]] < np.repeat(ids, lengths), np.cumsum(lengths)[:-1])
        out = []
        for doc, ws, hit in zip(ids.tolist(), words, repeated):
            gone = _spread(hit, window)
            kept = [w for w, g in zip(ws, gone) if not g] if hit.any() else ws
            out.append((doc, len(ws), len(ws) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "text"])

    docs = blocks.docs
    asked = docs.groupBy("block").applyInPandas(ask, "owner long, block long, codes binary, flags binary")
    hits = asked.groupBy("owner").applyInPandas(match, "block long, owner long, codes binary")
    windows = docs.groupBy("block").cogroup(hits.groupBy("block")).applyInPandas(
        extend, "owner long, block long, codes binary, docs binary")
    earlier = windows.groupBy("owner").applyInPandas(first_holder, "block long, codes binary, docs binary")
    return docs.groupBy("block").cogroup(earlier.groupBy("block")).applyInPandas(
        remove, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier document already holds in
    passages of 13 words or more, and a digest of the words that stay."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.selectExpr("doc_id", "n_words", "n_removed", "sha2(cast(text AS binary), 256) AS kept_sha256")
