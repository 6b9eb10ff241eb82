"""Ask every document which of its codes occur elsewhere.

Joining all shingles of a corpus row by row would shuffle many times its text.
Here documents form blocks of bounded size, and each block sends its distinct
codes once to the tasks that own them, packed in arrays. Those tasks answer each
block with the codes that matter. A code that a third of all documents hold
costs one entry per block, not one per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in one block, and for each task that owns codes.
BLOCK_BYTES, OWNER_BYTES = 3_000_000, 8_000_000


@dataclass(frozen=True)
class Blocks:
    """``docs`` has the columns block, doc_id and text; ``owners`` is the
    number of ranges that codes are dealt into."""

    docs: DataFrame
    owners: int


def in_blocks(docs: DataFrame) -> Blocks:
    """Deal documents into blocks by a hash of their id."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1))
    return Blocks(docs.select(block.alias("block"), "doc_id", "text"), size // OWNER_BYTES + 1)


def word_codes(texts: list[str | None], lower: bool) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """Words between ASCII white space of each text, and a 64-bit code for
    each. ``lower`` turns A-Z to lower case first."""
    words = []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if text else b""
        words.append((data.lower() if lower else data).split())
    flat = np.empty(sum(map(len, words)), dtype=object)
    flat[:] = [w for ws in words for w in ws]
    codes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, dtype=np.uint64)
    return words, np.split(codes, np.cumsum([len(w) for w in words])[:-1]) if words else []


def run_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for every run of ``n`` consecutive words."""
    if len(codes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(codes) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = (out ^ codes[i:len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


def owner_of(codes: np.ndarray, owners: int) -> np.ndarray:
    return ((codes >> np.uint64(32)) % np.uint64(owners)).astype(np.int64)


def by_owner(codes: np.ndarray, owners: int) -> list[tuple[int, np.ndarray]]:
    """(owner, positions of its codes) for every owner with codes."""
    owner = owner_of(codes, owners)
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[order])) + 1
    return [(int(owner[part[0]]), part) for part in np.split(order, cuts) if len(part)]
