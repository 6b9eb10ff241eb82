"""Join documents whose sets of word shingles are nearly equal.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. Candidates must share a token in the prefix of their sets
under three global orders: by rarity in the corpus, by hash, and by hash
backwards. Only pairs that pass every order have their sets compared.

Groups of thousands of copies stay cheap. Documents with equal sets are one
class. In each prefix token's list everyone is first compared with the most
typical member; only members that this leaves in different components are then
compared with each other, inside the task that holds the list, so no list turns
into rows for all its pairs, and still no link between components is lost. A shingle found in no other document also limits how
large an overlap can get, which rules out most of the rest unseen.

Defined results for odd input: a null or empty text has an empty set and no
links; a text shorter than a shingle is one shingle; repeated rows of one id are
one document. Only the id and text columns are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe.llm.components import connected_components
from wearframe.llm.crowds import split_crowded
from wearframe.llm.exchange import by_owner, in_blocks, owner_of, run_codes, word_codes
from wearframe.sources.sinks import checkpoint
from wearframe.sources.tables import read_table

#: Members of a token list compared in one task; longer lists are split.
LIST_ROWS = 1_000


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Sorted distinct shingle codes of each text."""
    codes = word_codes(texts, lower=True)[1]
    return [np.unique(run_codes(c, min(n, len(c)))) if len(c) else c for c in codes]


def _marked_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per document: set size and digest, how many shingles are found elsewhere,
    and for those that can have a partner the prefix by rarity and the set."""
    blocks = in_blocks(docs)
    owners = blocks.owners

    def ask(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(docs["text"].tolist(), shingle_words)
        codes, counts = np.unique(np.concatenate(sets), return_counts=True)
        # An owner and 32 bits are enough to count by: a rare clash only makes
        # two shingles look more common, the same in every document.
        return pd.DataFrame([(o, key[0], codes[i].astype("<u4").tobytes(), np.minimum(counts[i], 255).astype("u1").tobytes())
                             for o, i in by_owner(codes, owners)], columns=["owner", "block", "codes", "counts"])

    def answer(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        codes = [np.frombuffer(c, dtype="<u4") for c in asked["codes"]]
        counts = np.concatenate([np.frombuffer(c, dtype="u1") for c in asked["counts"]])
        _, at = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.bincount(at, counts)[at].astype("<u4")
        out = []
        for block, own, n in zip(asked["block"], codes, np.split(total, np.cumsum([len(c) for c in codes])[:-1])):
            out.append((block, key[0], own[n > 1].tobytes(), n[n > 1].tobytes()))
        return pd.DataFrame(out, columns=["block", "owner", "codes", "counts"])

    def mark(key: tuple, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        table = [np.frombuffer(c, dtype="<u4").astype(np.uint64) | np.uint64(o << 32)
                 for o, c in zip(answers["owner"], answers["codes"])]
        table = np.concatenate([*table, np.zeros(0, dtype=np.uint64)])
        found = np.concatenate([*(np.frombuffer(c, dtype="<u4") for c in answers["counts"]), np.zeros(0, dtype="<u4")])
        order = np.argsort(table)
        table, found = table[order], found[order]
        out = []
        for doc, own in zip(docs["doc_id"].tolist(), shingle_sets(docs["text"].tolist(), shingle_words)):
            size = len(own)
            digest = int((own * np.uint64(0xD6E8FEB86659FD93) ^ own >> np.uint64(32)).sum().astype(np.int64)) if size else 0
            short = owner_of(own, owners).astype(np.uint64) << np.uint64(32) | own & np.uint64(0xFFFFFFFF)
            at = np.minimum(np.searchsorted(table, short), max(0, len(table) - 1))
            shared = table[at] == short if len(table) else np.zeros(size, dtype=bool)
            known, many = own[shared], found[at[shared]] if len(table) else found
            prefix = size - -(-size * percent // 100) + 1 - (size - len(known))
            if size and prefix > 0 and len(known):
                rare = known[np.lexsort((known, many))[:prefix]].astype(np.int64)
                out.append((doc, size, digest, len(known), rare, own.astype(np.int64)))
            else:
                out.append((doc, size, digest, len(known), None, None))
        return pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "n_shared", "prefix", "shingles"])

    asked = blocks.docs.groupBy("block").applyInPandas(ask, "owner long, block long, codes binary, counts binary")
    answers = asked.groupBy("owner").applyInPandas(answer, "block long, owner long, codes binary, counts binary")
    return blocks.docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        mark, "doc_id long, n_shingles long, digest long, n_shared long, prefix array<long>, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share a prefix token in both directions of the
    hash order and whose sets are similar enough."""
    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"set_{s}"))
    length = lambda s: F.size(s) - F.ceil(F.size(s) * percent / 100).cast("int") + 1
    first = lambda s: F.slice(s, F.lit(1), length(s))
    last = lambda s: F.slice(s, F.size(s) - length(s) + 1, length(s))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.arrays_overlap(first("set_a"), first("set_b")) & F.arrays_overlap(last("set_a"), last("set_b")))
            .where(100 * both >= percent * either).select("a", "b"))


def _can_reach(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether an overlap of ``shared`` shingles is enough for these sizes."""
    return (100 + percent) * shared >= percent * (size_a + size_b)


def _overlaps(rows: np.ndarray, columns: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many columns each left row shares with each right row, for a sparse
    0/1 matrix given by the positions of its ones. Columns are taken a few
    thousand at a time, so memory is bounded by the number of rows."""
    n = int(rows.max()) + 1 if len(rows) else 0
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        a, b = np.searchsorted(columns, [start, start + 4096])
        part = np.zeros((max(n, left.max() + 1, right.max() + 1), 4096), dtype=np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        total += part[left] @ part[right].T
    return total


def _links_between_parts(members: pd.DataFrame, two_blocks: bool, percent: int) -> pd.DataFrame:
    """Links among the members of one token list that join different
    components, one for each member and component."""
    members = members.sort_values("doc_id", ignore_index=True)
    part, size = members["part"].to_numpy(), members["n"].to_numpy()
    if two_blocks:
        upper = members["upper"].to_numpy()
        left, right = np.flatnonzero(~upper), np.flatnonzero(upper)
    else:  # the largest component need not be compared with itself
        parts, counts = np.unique(part, return_counts=True)
        left, right = np.flatnonzero(part != parts[counts.argmax()]), np.arange(len(part))
    none = pd.DataFrame({"a": [], "b": []}, dtype="int64")
    if not len(left) or not len(right):
        return none
    _, columns, counts = np.unique(np.concatenate(members["shingles"].to_list()), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)  # in the hash order of its set
    prefix = np.repeat(size + size * -percent // 100 + 1, size)
    seen = counts[columns] > 1
    columns = np.unique(columns[seen], return_inverse=True)[1]
    rows, place, prefix, of = rows[seen], place[seen], prefix[seen], np.repeat(size, size)[seen]
    linked = part[left][:, None] != part[right][None, :]
    for within in (place < prefix, place >= of - prefix):
        linked &= _overlaps(rows[within], columns[within], left, right) > 0
    both = _overlaps(rows, columns, left, right)
    linked &= (100 + percent) * both >= percent * (size[left][:, None] + size[right][None, :])
    a, b = np.nonzero(linked)
    found = pd.DataFrame({"a": members["doc_id"].to_numpy()[left[a]], "b": members["doc_id"].to_numpy()[right[b]],
                          "part": part[right[b]]})
    return found.drop_duplicates(["a", "part"])[["a", "b"]] if len(found) else none


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; documents linked
    directly or through others share the smallest doc_id among them.
    ``percent`` is the least Jaccard similarity of a link."""
    marked = checkpoint(_marked_sets(docs, shingle_words, percent))
    classes = (marked.where("n_shingles > 0").groupBy("n_shingles", "digest")
               .agg(F.min("doc_id").alias("class_id")))
    sets = checkpoint(marked.where("prefix IS NOT NULL").join(
        classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    tokens = sets.select("doc_id", F.col("n_shingles").alias("n"), "n_shared", F.explode("prefix").alias("token"))

    # The member with the most shared shingles is what the others were copied from.
    hubs = tokens.groupBy("token").agg(
        F.max(F.struct(F.col("n_shared") / F.col("n"), -F.col("doc_id"))).getField("col2").alias("hub"),
        F.count("*").alias("members")).where("members > 1").select("token", (-F.col("hub")).alias("hub"))
    size_of = sets.select(F.col("doc_id").alias("hub"), F.col("n_shingles").alias("n_hub"), F.col("n_shared").alias("s_hub"))
    pairs = (tokens.join(hubs, "token").where("doc_id <> hub").select("doc_id", "n", "n_shared", "hub").distinct()
             .join(size_of, "hub").where(_can_reach(F.least("n_shared", "s_hub"), F.col("n"), F.col("n_hub"), percent)))
    links = checkpoint(_verified(pairs.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), sets, percent))
    parts = connected_components(links)

    # What is left to compare: members of one list in different components.
    placed = (tokens.join(parts, tokens.doc_id == parts.id, "left")
              .select("token", "doc_id", "n", "n_shared", F.coalesce("component_id", "doc_id").alias("part")))
    least = placed.groupBy("token").agg(F.min("n").alias("n_least"), F.count("*").alias("members")).where("members > 1")
    able = placed.join(least, "token").where(_can_reach(F.col("n_shared"), F.col("n"), F.col("n_least"), percent))
    mixed = able.groupBy("token").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("token")
    able = able.join(mixed, "token", "left_semi").select("token", "doc_id", "n", "n_shared", "part")
    able = split_crowded(able, "token", "doc_id", LIST_ROWS).join(sets.select("doc_id", "shingles"), "doc_id")
    rest = able.groupBy("token", "low", "high").applyInPandas(
        lambda key, rows: _links_between_parts(rows, key[1] != key[2], percent), "a long, b long")
    found = connected_components(links.unionAll(rest))

    of_class = classes.join(found, classes.class_id == found.id, "left").select(
        "n_shingles", "digest", F.coalesce("component_id", "class_id").alias("component_id"))
    return marked.join(of_class, ["n_shingles", "digest"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85)
