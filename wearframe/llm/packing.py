"""Pack tokenized documents into fixed training windows with little padding.

Each task packs the documents of its own partition, so nothing is shuffled and
no task sees more than one block of token ids at a time. Within a block,
overlong documents are first cut into full windows; what is left is placed by
best-fit decreasing, where a segment tree over remaining capacity finds the
tightest open window. Windows that stay poorly filled are joined end to end and
cut anew, so at most the tail of a partition is short.

Defined results for odd input: a null or empty text is one piece that holds only
the end token; repeated rows are packed like any others; an empty table gives no
rows. Only the id and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe.sources.tables import read_table

#: Token ids packed together; 4 million take about 16 MB.
BLOCK_TOKENS = 4_000_000
#: Windows with more than this share unfilled are joined and cut anew.
MAX_SLACK = 1 / 32

#: Splits text into words before byte-pair merges, as byte-level vocabularies expect.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable bytes as themselves, the others as code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def load_encoder(path: str, specials_in_text: bool = True) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for a tokenizer file. A plain
    byte-level vocabulary runs on the faster of two equivalent encoders; it
    gives up on about a million white-space characters in a row, and such texts
    go to the other. With ``specials_in_text`` the string of a special token
    stands for that token, otherwise it is ordinary text."""
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(path)
    exact.encode_special_tokens = not specials_in_text

    def encode_exactly(text: str) -> np.ndarray:
        return np.array(exact.encode(text, add_special_tokens=False).ids, dtype="<u4")

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    vocab = model["vocab"]
    specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    plain = (
        split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not spec.get("normalizer")
        and all(t.get("special") and not (t["lstrip"] or t["rstrip"] or t["single_word"])
                for t in spec.get("added_tokens", []))
        and all(vocab.get(m.replace(" ", "")) == 256 + i for i, m in enumerate(merges))
    )
    if plain:
        import tiktoken

        to_byte = byte_of_character()
        ranks = {bytes(to_byte[c] for c in t): i for t, i in vocab.items() if t not in specials}
        fast = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=specials)
        special = {"allowed_special": "all"} if specials_in_text else {"disallowed_special": ()}

        def encode(text: str) -> np.ndarray:
            try:
                return np.asarray(fast.encode_to_numpy(text, **special), dtype="<u4")
            except ValueError:
                return encode_exactly(text)

        return encode
    return encode_exactly


class OpenWindows:
    """Open windows by remaining capacity. Leaf c of the segment tree counts
    the windows with c free tokens; an inner node sums its children."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_free: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, index: int, free: int) -> None:
        self.by_free[free].append(index)
        self._count(free, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, free tokens) with the least free space
        that still holds ``need`` tokens."""
        node = need + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.by_free[free].pop(), free


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """Group items (by index) into windows; no item is longer than a window."""
    windows: list[list[int]] = []
    open_windows = OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take_tightest(lengths[i])
        if found is None:
            found = len(windows), window
            windows.append([])
        windows[found[0]].append(i)
        if found[1] > lengths[i]:
            open_windows.add(found[0], found[1] - lengths[i])
    return windows


# A piece is (doc_id, start, ids, doc_tokens).
Piece = tuple[int, int, np.ndarray, int]


def _cut(pieces: list[Piece], sizes: Iterator[int]) -> list[list[Piece]]:
    """Lay pieces end to end and cut them into sequences of the given sizes."""
    out: list[list[Piece]] = []
    free = 0
    for doc, start, ids, total in pieces:
        while len(ids):
            if not free:
                free = next(sizes)
                out.append([])
            part, ids = ids[:free], ids[free:]
            out[-1].append((doc, start, part, total))
            start += len(part)
            free -= len(part)
    return out


def pack_block(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of one block, and the pieces of a last one that is not full."""
    full, rest = [], []
    for doc, start, ids, total in pieces:
        whole = len(ids) // window * window
        full += [[(doc, start + i, ids[i:i + window], total)] for i in range(0, whole, window)]
        if whole < len(ids):
            rest.append((doc, start + whole, ids[whole:], total))
    groups = [[rest[i] for i in g] for g in best_fit_decreasing([len(p[2]) for p in rest], window)]
    size = [sum(len(p[2]) for p in g) for g in groups]
    least = window * (1 - MAX_SLACK)
    full += [g for g, n in zip(groups, size) if n >= least]
    again = _cut([p for g, n in zip(groups, size) if n < least for p in g], iter(lambda: window, 0))
    tail = again.pop() if again and sum(len(p[2]) for p in again[-1]) < window else []
    return full + again, tail


def _powers_of_two(n: int) -> Iterator[int]:
    return (1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of all documents in sequences of at most ``window`` tokens.

    One row per piece: doc_id, start (the document's ids before it), ids
    (little-endian unsigned 32-bit), doc_tokens (with the end token),
    sequence_id and offset in that sequence. The short tail of a partition is
    cut into lengths that are powers of two, which trainers take unpadded."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        end = np.array([end_id], dtype="<u4")

        def rows(sequences: list[list[Piece]]) -> pd.DataFrame:
            nonlocal next_id
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, ids, total in pieces:
                    out.append((doc, start, ids.tobytes(), total, next_id, offset))
                    offset += len(ids)
                next_id += 1
            return pd.DataFrame(out, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        pending: list[Piece] = []
        held = 0
        for batch in batches:
            for key, body in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = np.concatenate([encode(body or ""), end])
                pending.append((key, 0, ids, len(ids)))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    sequences, pending = pack_block(pending, window)
                    held = sum(len(p[2]) for p in pending)
                    yield rows(sequences)
        sequences, tail = pack_block(pending, window)
        yield rows(sequences + _cut(tail, _powers_of_two(sum(len(p[2]) for p in tail))))

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(pack, _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every token of every document lies in sequences of 2,048 tokens,
    with a checksum of each piece. ``tokenizer`` defaults to the byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
