"""Rank documents for many search texts by weighted term matches.

Documents are read once into blocks of posting lists, which hold only terms that
some search text has. Each block is then searched for every text by a hybrid of
two classic ways. Short lists are added up term at a time into one table of
partial scores. That table then takes part like one more list, with its greatest
sum as its bound, in a document-at-a-time pass over the long lists: documents
that cannot reach the best scores so far are skipped, by the lists' bounds. A
task keeps its best scores from block to block, so later blocks skip more.

Scores use counts over all documents: a term weighs more the fewer documents hold
it, and a match in a long document counts less. Search texts are taken in slices
of bounded size, since their terms go to every task.

Defined results for odd input: a search text without terms, or whose terms no
document has, gets no rows. Search rows are independent: repeated ones, and ones
without an id, get results of their own. Null and empty documents match nothing
and count neither as documents nor towards the mean length. A document without an
id comes before others of equal score. Other columns are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wearframe.llm.batches import in_blocks, narrow, widen
from wearframe.sources.sinks import checkpoint
from wearframe.sources.tables import read_table

#: Bytes of documents in one block of posting lists.
BLOCK_BYTES = 16_000_000
#: Bytes of search texts whose terms are looked for in one pass over the documents.
SLICE_BYTES = 8_000_000
#: Lists that hold at most this share of a block's documents are short.
SHORT_SHARE = 1 / 32
#: Documents in the first stretch of a pass; each stretch is twice the last.
FIRST_STRETCH = 256

#: Terms are runs of ASCII letters and digits and of all other characters above ASCII.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stands for a missing document id, so that it sorts first.
_NO_ID = -(1 << 63)

_LONGS = pa.list_(pa.int64())
_LISTS = pa.schema({"doc_id": _LONGS, "lengths": _LONGS, "terms": _LONGS, "holders": _LONGS,
                    "at": pa.binary(), "uses": pa.binary()})
_FOUND = pa.schema({"item": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


def posting_lists(doc_ids: np.ndarray, texts: list[str | None], number_of: dict[bytes, int]) -> dict[str, object]:
    """Posting lists of the known terms: ``holders[i]`` documents hold
    ``terms[i]``; ``at`` has their positions and ``uses`` how often each does."""
    order = np.argsort(doc_ids, kind="stable")
    lengths, known = np.zeros(len(texts), dtype=np.int64), []
    for place, i in enumerate(order.tolist()):
        words = terms_of(texts[i])
        lengths[place] = len(words)
        numbers = np.array([number_of[w] for w in words if w in number_of], dtype=np.int64)
        known.append(numbers * len(texts) + place)
    held, uses = np.unique(np.concatenate([*known, np.zeros(0, dtype=np.int64)]), return_counts=True)
    terms, holders = np.unique(held // max(1, len(texts)), return_counts=True)
    return {"doc_id": doc_ids[order], "lengths": lengths, "terms": terms, "holders": holders,
            "at": narrow(held % max(1, len(texts))), "uses": narrow(uses)}


def impacts(uses: np.ndarray, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """How much each posting counts, before its term's weight: more uses count
    ever less, and less so in documents longer than the mean."""
    relative = 25 + 75 * lengths * n_documents // max(1, n_terms)
    return 1_000_000_000 * uses // (1000 * uses + 8 * relative)


def weight(n_documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))


def _added_up(documents: list[np.ndarray], scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each document once, in order, with the sum of its scores."""
    documents, scores = np.concatenate(documents), np.concatenate(scores)
    if not len(documents):
        return documents, scores
    order = np.argsort(documents, kind="stable")
    documents = documents[order]
    starts = np.flatnonzero(np.diff(documents, prepend=-1))
    return documents[starts], np.add.reduceat(scores[order], starts)


class Best:
    """The best ``k`` documents so far: highest score, then lowest id."""

    def __init__(self, k: int):
        self.k, self.doc_ids, self.scores = k, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    @property
    def least(self) -> int:
        """A document needs this score at least to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.concatenate([self.doc_ids, doc_ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((doc_ids, -scores))[:self.k]
        self.doc_ids, self.scores = doc_ids[order], scores[order]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, best: Best) -> None:
    """Add a block's best documents to ``best``. Each list has the positions of
    its documents, in order, and what each adds to the score."""
    short = [x for x in lists if len(x[0]) <= len(doc_ids) * SHORT_SHARE]
    rest = [x for x in lists if len(x[0]) > len(doc_ids) * SHORT_SHARE]
    if short:
        rest.append(_added_up(*zip(*short)))
    rest = sorted(((int(scores.max()), at, scores) for at, scores in rest), key=lambda x: x[0])
    bounds = np.cumsum([bound for bound, _, _ in rest])  # what the lists up to this one add at most
    start, stretch = 0, FIRST_STRETCH
    while start < len(doc_ids):
        # Documents that only the first lists hold stay below the best so far.
        needed = int(np.searchsorted(bounds, best.least))
        if needed == len(rest):
            return
        parts = [(at, scores, *np.searchsorted(at, [start, start + stretch])) for _, at, scores in rest[needed:]]
        found, score = _added_up([at[i:j] for at, _, i, j in parts], [s[i:j] for _, s, i, j in parts])
        for n in range(needed - 1, -1, -1):
            able = score + bounds[n] >= best.least
            found, score = found[able], score[able]
            _, at, scores = rest[n]
            place = np.minimum(np.searchsorted(at, found), len(at) - 1)
            score = score + np.where(at[place] == found, scores[place], 0)
        able = score >= best.least
        best.add(doc_ids[found[able]], score[able])
        start, stretch = start + stretch, 2 * stretch


def _search_slice(docs: DataFrame, texts: list[str | None], k: int, block_bytes: int) -> DataFrame:
    """(item, doc_id, score) of the best ``k`` documents of each text, by its position."""
    spark = docs.sparkSession
    wanted = [Counter(terms_of(t)) for t in texts]
    number_of = {term: n for n, term in enumerate(sorted(set().union(*wanted)))}
    shared_numbers = spark.sparkContext.broadcast(number_of)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, block_bytes):
            lists = posting_lists(batch.column("doc_id").to_numpy(), batch.column("text").to_pylist(), shared_numbers.value)
            yield pa.RecordBatch.from_pydict({c: [v] for c, v in lists.items()}, schema=_LISTS)

    kept_ids = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")
    blocks = checkpoint(kept_ids.mapInArrow(index, from_arrow_schema(_LISTS)))
    sizes = blocks.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    n_documents, n_terms = sizes[0], sizes[1] or 0
    # One row for each term of this slice.
    holders = dict(blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
                   .groupBy("t.terms").agg(F.sum("t.holders")).collect())
    weights = {n: weight(n_documents, h) for n, h in holders.items()}
    queries = [{number_of[t]: uses * weights[number_of[t]] for t, uses in terms.items() if number_of[t] in weights}
               for terms in wanted]
    shared_queries = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in shared_queries.value]
        for block in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            doc_ids, lengths, terms, counts = (
                block.column(c)[0].values.to_numpy() for c in ("doc_id", "lengths", "terms", "holders"))
            at, uses = (widen(block.column(c)[0].as_py(), int(counts.sum())) for c in ("at", "uses"))
            impact, ends = impacts(uses, lengths[at], n_documents, n_terms), np.cumsum(counts)
            place = {t: slice(e - n, e) for t, e, n in zip(terms.tolist(), ends.tolist(), counts.tolist())}
            for query, of_query in zip(shared_queries.value, best):
                lists = [(at[place[t]], w * impact[place[t]]) for t, w in query.items() if w and t in place]
                if lists:
                    search_block(lists, doc_ids, of_query)
        for item, of_query in enumerate(best):
            if len(of_query.doc_ids):
                yield pa.RecordBatch.from_pydict({
                    "item": np.full(len(of_query.doc_ids), item), "doc_id": of_query.doc_ids, "score": of_query.scores,
                }, schema=_FOUND)

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = blocks.mapInArrow(search, from_arrow_schema(_FOUND)).withColumn("rank", F.row_number().over(order))
    found = checkpoint(found.where(F.col("rank") <= k))
    shared_numbers.unpersist()
    shared_queries.unpersist()
    return found


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, slice_bytes: int = SLICE_BYTES,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every item (item_id, text):
    item_id, rank from 1, doc_id and score."""
    spark = docs.sparkSession
    slices = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // slice_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    out = None
    for n in range(slices):
        rows = items.select("item_id", "text").where(part == n).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _search_slice(docs, [r["text"] for r in rows], k, block_bytes).join(names, "item").select(
            "item_id", F.col("rank").cast("int").alias("rank"),
            F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
