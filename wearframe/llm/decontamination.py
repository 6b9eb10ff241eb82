"""Find benchmark passages in documents.

Every benchmark item is a list of windows of consecutive words. A document word
is hit when an occurrence of a window covers it. Searching for whole windows is
a set join with prefix filtering: a window's shingles (short runs of words) are
ordered by how many documents hold them, and only the rarest one, the necessary
prefix of an exact match, is joined. Its position in the window fixes where the
window would have to start, the document's bounds discard starts that do not fit,
and the words themselves are compared at the rest.

Both sides stay in Spark tables, however large the benchmark is. Documents are
read twice, once to count shingles and once to search, and never shuffled: a bit
filter of fixed size, the only thing that goes through the driver, tells them which
of their shingles can matter. Only those are joined, with the few words around them.

Defined results for odd input: null and empty texts have no words and no hits;
items without a word are never found; items without an id are found as one item
whose id is null; documents that share an id, or have none, keep rows of their own;
an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from wearframe.llm.batches import in_blocks
from wearframe.sources.sinks import checkpoint
from wearframe.sources.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Bits of one filter. More shingles than bits make it useless, never wrong.
FILTER_BITS = 1 << 26
#: Bytes of text that a task looks at together.
BLOCK_BYTES = 2_000_000

# A-Z to lower case; every ASCII sign that is no letter or digit to a blank.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split(b" ") if text else []


def _codes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def _runs(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for every run of ``n`` consecutive words."""
    if len(codes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(codes) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - n + 1 + i]
        out ^= out >> np.uint64(29)
    return out


def _batch_words(texts: list[str | None]) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """Words of each text and their codes, hashed together."""
    words = [[w for w in words_of(t) if w] for t in texts]
    codes = _codes([w for ws in words for w in ws])
    return words, np.split(codes, np.cumsum([len(w) for w in words])[:-1]) if words else []


def _bit_filters(shingles: DataFrame) -> dict[int, np.ndarray]:
    """For each shingle length, a bit for every code (length, code) of a table.
    At most ``FILTER_BITS`` bits for each of ``SHINGLE_WORDS`` lengths."""
    bit = F.col("code").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = shingles.select("length", F.shiftright(bit, 6).alias("cell"),
                           F.expr("shiftleft(1L, int(code & 63))").alias("bits"))
    cells = bits.groupBy("length", "cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    lengths, cell, bits = (cells.column(c).to_numpy() for c in ("length", "cell", "bits"))
    filters = {}
    for n in np.unique(lengths).tolist():
        filters[n] = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
        filters[n][cell[lengths == n]] = bits[lengths == n].astype(np.uint64)
    return filters


def _passing(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the codes whose bit is set."""
    cells = bits[(codes & np.uint64(64 * len(bits) - 1)) >> np.uint64(6)]
    return np.flatnonzero(cells >> (codes & np.uint64(63)) & np.uint64(1))


def _item_shingles(items: DataFrame, window: int) -> DataFrame:
    """Every shingle (item, position, length, code) of the items (item, text)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, codes in zip(batch["item"].tolist(), _batch_words(batch["text"].tolist())[1]):
                n = min(SHINGLE_WORDS, window, len(codes))
                if n:
                    runs = _runs(codes, n).astype(np.int64)
                    yield pd.DataFrame({"item": item, "position": np.arange(len(runs)), "length": n, "code": runs})

    return items.mapInPandas(cut, "item long, position long, length long, code long")


def _count_documents(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """In how many documents (length, code, documents) each shingle of a table occurs."""
    filters = docs.sparkSession.sparkContext.broadcast(_bit_filters(shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_blocks(batches, BLOCK_BYTES):
            codes = _batch_words(part.column("text").to_pylist())[1]
            for n, bits in filters.value.items():
                runs = [_runs(c, n) for c in codes]
                held, documents = np.unique(np.concatenate([np.unique(r[_passing(r, bits)]) for r in runs]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"length": np.full(len(held), n), "code": held.astype(np.int64), "documents": documents})

    counts = docs.select("text").mapInArrow(count, "length long, code long, documents long")
    return counts.groupBy("length", "code").agg(F.sum("documents").alias("documents"))


def _rarest_shingles(items: DataFrame, documents: DataFrame, window: int) -> DataFrame:
    """The windows of all items (item, length, code, offset, words), each with its
    rarest shingle and where that stands in it. Windows with a shingle that no
    document holds occur nowhere and are left out.

    ``documents`` has the number of documents for each shingle of an item, in order."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, codes = _batch_words(batch["text"].tolist())
            for item, ws, cs, held in zip(batch["item"].tolist(), words, codes, batch["documents"]):
                size = min(window, len(ws))
                n = min(SHINGLE_WORDS, size)
                runs, held = _runs(cs, n), np.asarray(held)
                rank = np.empty(len(runs), dtype=np.int64)
                rank[np.lexsort((runs, held))] = np.arange(len(runs))
                offset = np.lib.stride_tricks.sliding_window_view(rank, size - n + 1).argmin(axis=1)
                start = np.flatnonzero(held[np.arange(len(offset)) + offset])
                for own in (start[i:i + 10_000] for i in range(0, len(start), 10_000)):
                    yield pd.DataFrame({"item": item, "length": n, "code": runs[own + offset[own]].astype(np.int64),
                                        "offset": offset[own], "words": [ws[i:i + size] for i in own.tolist()]})

    return items.join(documents, "item").select("item", "text", "documents").mapInPandas(
        pick, "item long, length long, code long, offset long, words array<binary>")


def _benchmark_windows(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct windows that documents may hold (length, code, offset, words),
    with the ids of their items."""
    items = checkpoint(benchmark.where("text IS NOT NULL").select(
        F.monotonically_increasing_id().alias("item"), "item_id", "text"))
    shingles = checkpoint(_item_shingles(items.select("item", "text"), window))
    held = F.struct("position", F.coalesce("documents", F.lit(0)).alias("documents"))
    documents = shingles.join(_count_documents(docs, shingles), ["length", "code"], "left").groupBy("item").agg(
        F.array_sort(F.collect_list(held))["documents"].alias("documents"))
    windows = _rarest_shingles(items, documents, window).join(items.select("item", "item_id"), "item")
    # In a struct, since collect_set passes over nulls.
    return checkpoint(windows.groupBy("length", "code", "offset", "words").agg(
        F.collect_set(F.struct("item_id")).alias("items")))


def _candidates(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """For every document one row (row, doc_id, n_words), and one for each of its
    shingles that may be the rarest of a window: also length, code, position (at)
    and the words around it, from position ``first`` on."""
    filters = docs.sparkSession.sparkContext.broadcast(_bit_filters(windows))
    numbers = ["row", "n_words", "length", "code", "at", "first"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for part in in_blocks(batches, BLOCK_BYTES):
            source, out, around = [], [], []
            for i, (words, codes) in enumerate(zip(*_batch_words(part.column("text").to_pylist()))):
                source.append(i)
                out.append((row + i, len(words), None, None, None, None))
                around.append(None)
                for n, bits in filters.value.items():
                    runs = _runs(codes, n)
                    # A shorter shingle is a whole window.
                    reach = window if n == SHINGLE_WORDS else n
                    for at in _passing(runs, bits).tolist():
                        first = max(0, at + n - reach)
                        source.append(i)
                        out.append((row + i, len(words), n, int(runs[at].astype(np.int64)), at, first))
                        around.append(words[first:at + reach])
            row += part.num_rows
            columns = dict(zip(numbers, (pa.array(c, pa.int64()) for c in zip(*out))))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column("doc_id").take(pa.array(source)), **columns, "around": pa.array(around, pa.list_(pa.binary()))})

    schema = StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in numbers),
                         StructField("around", ArrayType(BinaryType()))])
    return checkpoint(docs.select("doc_id", "text").mapInArrow(scan, schema))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words in an occurrence of any
    window) and items (ids of the items found)."""
    windows = _benchmark_windows(docs, benchmark, window)
    rows = _candidates(docs, windows, window)
    start, size = F.col("at") - F.col("offset"), F.size("words")
    there = F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)).cast("int"), size)
    found = (rows.where("code IS NOT NULL").join(windows, ["length", "code"])
             .where((start >= 0) & (start + size <= F.col("n_words")) & (there == F.col("words")))
             .select("row", F.struct(start.alias("start"), (start + size).alias("end")).alias("span"), "items"))
    found = found.groupBy("row").agg(
        F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))

    def cover(acc, span):
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], acc["end"]))
        return F.struct(F.greatest(acc["end"], span["end"]).alias("end"), (acc["n"] + fresh).alias("n"))

    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    n_hit = F.aggregate(F.array_sort("spans"), none, cover, lambda a: a["n"])
    return rows.where("code IS NULL").select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_sort(F.col("items")["item_id"]), F.array()).alias("items"))


def is_contaminated(n_hit, n_words):
    """At least a twentieth of the words come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
