"""Align the tokens that two tokenizers cut from the same text.

Both tokenizers cover the same bytes, so their token ends are two sorted lists
over one range. Merging the lists finds every pair of tokens that overlap; where
both have a token end, a group closes. The merge is cut into pieces of equal work
by binary searches along its diagonals, whatever the lengths of the documents. A
group that runs on into the next piece is closed there.

How often a pair of ids is linked over the whole corpus says how well the ids
correspond. Documents are handled in blocks of bounded size. A block reports each
of its pairs once, with the number of its documents that hold it, and gets the
corpus-wide count of those pairs back.

Defined results for odd input: a document without text, or whose tokens do not
give its bytes back (a text may hold the character that stands for a space), has
no tokens, groups or links. Repeated rows and rows without an id count like any
others. An empty table gives no rows. Only the id and text columns are read, so
other columns cannot clash.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wearframe.llm.batches import in_blocks, narrow, widen
from wearframe.llm.packing import byte_of_character, load_encoder
from wearframe.sources.sinks import checkpoint
from wearframe.sources.tables import read_table

#: Bytes of text aligned at a time (a longer document is a block of its own).
BLOCK_BYTES = 4_000_000
#: Token ends that one piece of a merge takes.
PIECE_ENDS = 1 << 20


def merge_path(left: np.ndarray, right: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first d values are from ``left``, for every d in
    ``diagonals``, when two sorted arrays are merged. Of equal values the one
    from ``left`` comes first."""
    low, high = np.maximum(0, diagonals - len(right)), np.minimum(diagonals, len(left))
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        other = np.where(open_, diagonals - middle - 1, 0)
        before = left[middle] <= right[other]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def merge_ends(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge two sorted lists of token ends, piece by piece. Each piece gives the
    overlapping tokens as two arrays of positions in ``a`` and ``b``, and the
    positions where both have an end."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece_ends), len(a) + len(b))
    splits = merge_path(a, b, diagonals)
    for i, i_next, d, d_next in zip(splits, splits[1:], diagonals, diagonals[1:]):
        j, j_next = d - i, d_next - i_next
        own_a, own_b = np.arange(i, i_next), np.arange(j, j_next)
        # A token of a overlaps the token of b that holds its last byte, and the other way round.
        at_b = j + np.searchsorted(b[j:j_next], a[i:i_next], "left")
        at_a = i + np.searchsorted(a[i:i_next], b[j:j_next], "right")
        # The equal end of a may be the last one of the piece before.
        both = (at_a > 0) & (a[at_a - 1] == b[j:j_next])
        yield (np.concatenate([own_a, at_a[~both]]), np.concatenate([at_b, own_b[~both]]),
               at_a[both] - 1, own_b[both])


@dataclass(frozen=True)
class Vocabulary:
    """Turns texts into token ids; ``token_bytes`` has the bytes of each id."""

    encode: Callable[[list[str]], list[np.ndarray]]
    token_bytes: list[bytes]


@lru_cache(maxsize=2)
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level tokenizer file, given texts with a space in front."""
    encode, to_byte = load_encoder(path, specials_in_text=False), byte_of_character()
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
    return Vocabulary(lambda texts: [encode(" " + t) for t in texts], tokens)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A sentence-piece model, which puts the space in front itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(pieces)]
    return Vocabulary(lambda texts: [np.array(ids, dtype="<u4") for ids in model.encode(texts, num_threads=1)], tokens)


def _token_ids(texts: list[str | None], vocabularies: list[Vocabulary]) -> list[list[np.ndarray]]:
    """Ids of every text by each vocabulary, or none by either where the tokens
    do not give the bytes of the text back."""
    none = np.zeros(0, dtype="<u4")
    coded = [v.encode([t or "" for t in texts]) for v in vocabularies]
    for i, text in enumerate(texts):
        data = b" " + text.encode("utf-8", "surrogatepass") if text else None
        if any(data != b"".join(map(v.token_bytes.__getitem__, ids[i].tolist())) for v, ids in zip(vocabularies, coded)):
            for ids in coded:
                ids[i] = none
    return coded


def _per_document(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of the given sizes."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _group_texts(a_ids, b_ids, a_ends_group, b_ends_group, sizes) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each document: the ids of every group."""
    a_last, b_last = np.flatnonzero(a_ends_group), np.flatnonzero(b_ends_group)
    a_group, b_group = np.cumsum(a_ends_group) - a_ends_group, np.cumsum(b_ends_group) - b_ends_group
    texts = np.empty(len(a_ids) + len(b_ids), dtype=object)
    for ids, ends, place, marks in (
        (a_ids, a_ends_group, np.arange(len(a_ids)) + np.concatenate([[0], b_last + 1])[a_group], ",|"),
        (b_ids, b_ends_group, np.arange(len(b_ids)) + (a_last + 1)[b_group], ",;"),
    ):
        if len(ids):
            shown = np.array([f"{i}{mark}" for i in range(int(ids.max()) + 1) for mark in marks], dtype=object)
            texts[place] = shown[2 * ids.astype(np.int64) + ends]
    parts, ends = texts.tolist(), np.cumsum(sizes)
    return ["".join(parts[end - size:end])[:-1] for size, end in zip(sizes.tolist(), ends.tolist())]


_LONGS = pa.list_(pa.int64())
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: One row holds a block: a list entry for each document, or for each pair.
_BLOCK = pa.schema({
    "block": pa.int64(), "doc_id": _LONGS, **{c: _LONGS for c in _COUNTS}, "groups": pa.list_(pa.string()),
    "pairs": _LONGS, "holders": _LONGS, "entries": _LONGS, "at": pa.binary(), "uses": pa.binary(),
})
_DOCUMENT = pa.schema({
    "doc_id": pa.int64(), **{c: pa.int64() for c in _COUNTS}, "groups": pa.string(),
    "n_best": pa.int64(), "count_sum": pa.int64(),
})


def align_block(texts: list[str | None], first: Vocabulary, second: Vocabulary) -> dict[str, object]:
    """Counts, groups and linked id pairs of some documents. ``pairs`` lists the
    different pairs (the first id in the upper 32 bits, the second in the lower),
    ``holders`` how many of the documents hold each. Document d has
    ``entries[d]`` of them: ``at`` says which, ``uses`` how often."""
    a_ids, b_ids = _token_ids(texts, [first, second])
    n_a, n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
    a_ids, b_ids = np.concatenate(a_ids), np.concatenate(b_ids)
    size_a, size_b = (np.array([len(t) for t in v.token_bytes]) for v in (first, second))
    a_ends, b_ends = np.cumsum(size_a[a_ids]), np.cumsum(size_b[b_ids])
    a_document = np.repeat(np.arange(len(texts)), n_a)
    a_ends_group, b_ends_group = np.zeros(len(a_ids), dtype=np.int64), np.zeros(len(b_ids), dtype=np.int64)

    width = len(second.token_bytes)
    span = len(first.token_bytes) * width
    links = []
    for a_at, b_at, a_closed, b_closed in merge_ends(a_ends, b_ends):
        pair = a_ids[a_at].astype(np.int64) * width + b_ids[b_at]
        links.append(a_document[a_at] * span + pair)
        a_ends_group[a_closed] = 1
        b_ends_group[b_closed] = 1
    held, uses = np.unique(np.concatenate([*links, np.zeros(0, dtype=np.int64)]), return_counts=True)
    holder = held // span
    pairs, at, holders = np.unique(held % span, return_inverse=True, return_counts=True)
    entries = np.bincount(holder, minlength=len(texts))
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": _per_document(a_ends_group, n_a), "n_links": _per_document(uses, entries),
        "groups": _group_texts(a_ids, b_ids, a_ends_group, b_ends_group, n_a + n_b),
        "pairs": pairs // width << 32 | pairs % width, "holders": holders, "entries": entries, "at": narrow(at), "uses": narrow(uses),
    }


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str,
                     shown: Callable[[Column], Column] = lambda groups: groups,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``byte_level`` (A) and ``pieces`` (B) are tokenizer files. One row per
    document: doc_id; n_a and n_b tokens; n_groups; n_links (overlapping tokens);
    groups, the ids of every group as text; n_best, the links whose id pair is
    held by as many documents as any pair of that A id; count_sum, the number of
    documents that hold a link's pair, summed over links. ``shown`` can shorten
    the groups text before it is stored."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_vocabulary(byte_level), piece_vocabulary(pieces)
        base = TaskContext.get().partitionId() << 32
        for n, batch in enumerate(in_blocks(batches, block_bytes)):
            found = align_block(batch.column("text").to_pylist(), first, second)
            row = {"block": base + n, "doc_id": batch.column("doc_id").to_pylist(), **found}
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()}, schema=_BLOCK)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                value = lambda name: row.column(name)[0]
                entries = value("entries").values.to_numpy()
                n = int(entries.sum())
                at, uses = widen(value("at").as_py(), n), widen(value("uses").as_py(), n)
                counts = value("counts").values.to_numpy() if n else np.zeros(0, dtype=np.int64)
                yield pa.RecordBatch.from_pydict({
                    **{c: value(c).values for c in ("doc_id", *_COUNTS, "groups")},
                    "n_best": _per_document(uses * (counts[at] < 0), entries),
                    "count_sum": _per_document(uses * np.abs(counts[at]), entries)}, schema=_DOCUMENT)

    blocks = checkpoint(docs.select("doc_id", "text").mapInArrow(align, from_arrow_schema(_BLOCK)).withColumn("groups", F.transform("groups", shown)))
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    counts = held.groupBy("pair").agg(F.sum("holders").alias("n"))
    # One row for each id of the first vocabulary, whatever the size of the corpus.
    first_id = F.shiftright("pair", 32)
    most = counts.groupBy(first_id.alias("first_id")).agg(F.max("n").alias("most"))
    rated = counts.withColumn("first_id", first_id).join(F.broadcast(most), "first_id").select(
        "pair", F.when(F.col("n") == F.col("most"), -F.col("n")).otherwise(F.col("n")).alias("n"))
    answers = held.select("block", "pair").join(rated, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "n"))).getField("n").alias("counts"))
    return blocks.drop("pairs", "holders").join(answers, "block", "left").mapInArrow(
        rate, from_arrow_schema(_DOCUMENT))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of every document, with a digest of its groups.
    ``tokenizers`` is the folder of the tokenizer files, by default the one that
    TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    return align_tokenizers(
        read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"), digest,
    ).withColumnRenamed("groups", "groups_sha256")
