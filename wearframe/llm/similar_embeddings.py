"""Link embeddings whose cosine reaches a threshold, by lattice hashing.

Random projections take each unit vector to a few points in eight dimensions,
and each point is decoded to its nearest point of the E8 lattice. A table's cell
is one lattice point per projection; every vector also enters the neighbouring
cell it lies closest to. More vectors get finer cells in more tables, chosen so
that about 98 % of the links at the threshold are found at every size, and more
above it, while a vector meets about as many strangers as before.

Vectors first meet as short sketches of signs. Only those with a likely partner
in a cell are fetched whole and have their cosine computed in double precision, so
no link is false. Equal vectors are hashed once. Crowded cells are split into
blocks that are compared pairwise in separate tasks, and each task returns counts
and components, never the pairs themselves.

Defined results for odd input: vectors that are null, empty, zero or hold null
or non-finite numbers link with nothing; vectors of different lengths never link;
repeated rows count as one vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe.llm.components import connected_components
from wearframe.llm.crowds import split_crowded
from wearframe.sources.sinks import checkpoint
from wearframe.sources.tables import read_table

#: Share of the links at the threshold that the tables find.
RECALL = 0.98
#: Signs in a sketch.
SKETCH_BITS = 128
#: Comparing this many sketches takes as long as sending one into another cell.
COMPARISONS_PER_ENTRY = 50
#: Vectors compared at a time; fuller cells are split.
CELL_ROWS = 2_000
#: Cells with more vectors are compared one by one, as matrices.
SMALL_CELL = 32


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest points of the E8 lattice: even-sum whole numbers, or those
    shifted by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def _shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    pairs = [(i, j, a, b) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    half = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])
    return np.concatenate([whole, half])


NEIGHBOURS = _shortest_vectors()


def _own_and_nearest(x: np.ndarray, factors: np.ndarray) -> list[np.ndarray]:
    """Codes of each point's lattice point and of the neighbour it lies closest to."""
    own = nearest_e8(x)
    near = own + NEIGHBOURS[((x - own) @ NEIGHBOURS.T).argmax(1)]
    return [((2 * p).astype(np.int64).astype(np.uint64) * factors).sum(1) for p in (own, near)]


@dataclass(frozen=True)
class Hashing:
    """How vectors are hashed: ``tables`` of cells, each made of points of
    ``lattices`` lattices, with the unit sphere ``scale`` times a lattice's unit."""

    tables: int
    lattices: int
    scale: float

    @property
    def probes(self) -> int:
        """Cells that a vector enters in each table."""
        return 2 ** self.lattices

    @classmethod
    def for_size(cls, vectors: int, least_cosine: float) -> Hashing:
        """The cheapest way to find ``RECALL`` of the links among so many vectors.

        Made-up directions tell how often two vectors at the threshold, and two
        unrelated ones, share a point of one lattice."""
        rng = np.random.default_rng(7)
        factors = rng.integers(1, 2**62, 8).astype(np.uint64) | np.uint64(1)
        a, b = rng.normal(size=(2, 10_000, 64))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b *= np.sqrt(max(0.0, 1 - least_cosine ** 2)) / np.linalg.norm(b, axis=1, keepdims=True)
        b += least_cosine * a
        options = []
        for scale in np.arange(2.5, 6.5, 0.5):
            left, right = (_own_and_nearest(x[:, :8] * scale, factors) for x in (a, b))
            linked = np.any([p == q for p in left for q in right], axis=0).mean()
            met = np.unique(np.concatenate(left), return_counts=True)[1].astype(float)
            unrelated = (met * (met - 1)).sum() / len(a) ** 2
            for lattices in range(1, 6):
                share = min(linked ** lattices, RECALL)
                if share > 0:
                    tables = int(np.ceil(np.log(1 - RECALL) / np.log(1 - share)))
                    cost = tables * (COMPARISONS_PER_ENTRY * 2 ** lattices + vectors * unrelated ** lattices)
                    options.append((cost, tables, lattices, float(scale)))
        return cls(*min(options)[1:])


def cells(unit: np.ndarray, hashing: Hashing, seed: int = 5) -> np.ndarray:
    """Cell codes of each unit vector: for every table, all choices of own or
    closest neighbouring lattice point."""
    size = unit.shape[1]
    rng = np.random.default_rng([seed, size])
    factors = rng.integers(1, 2**62, (hashing.lattices, 8), dtype=np.int64).astype(np.uint64) | np.uint64(1)
    out = []
    for table in range(hashing.tables):
        codes = np.full((len(unit), 1), (size << 20) + table + 1, dtype=np.uint64)
        for lattice in range(hashing.lattices):
            basis = np.linalg.qr(rng.normal(size=(max(8, size), 8)))[0][:size]
            both = _own_and_nearest(unit @ basis * hashing.scale * np.sqrt(size / 64), factors[lattice])
            codes = np.concatenate([(codes * np.uint64(0x9E3779B97F4A7C15)) ^ b[:, None] for b in both], axis=1)
        out.append(codes ^ codes >> np.uint64(31))
    return np.concatenate(out, axis=1).astype(np.int64)


def sketches(unit: np.ndarray, seed: int = 6) -> np.ndarray:
    """On which side of random planes each vector lies, as two whole numbers."""
    planes = np.random.default_rng([seed, unit.shape[1]]).normal(size=(unit.shape[1], SKETCH_BITS))
    return np.packbits(unit @ planes > 0, axis=1).view(np.int64)


def most_differing_signs(least_cosine: float) -> float:
    """Sketches of a link differ in more signs about three times in a million."""
    share = np.arccos(np.clip(least_cosine, -1, 1)) / np.pi
    return SKETCH_BITS * share + 4.5 * np.sqrt(SKETCH_BITS * share * (1 - share)) + 1


CELL = ["cell", "low", "high"]


def _whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join batches sorted by cell so that none ends inside a cell."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = (held[CELL] == held[CELL].iloc[-1]).all(axis=1).to_numpy()
        start = len(held) - int(last[::-1].cumprod().sum())
        if start:
            yield held.iloc[:start]
            held = held.iloc[start:]
    if held is not None:
        yield held


def _cell_numbers(rows: pd.DataFrame) -> np.ndarray:
    key = rows[CELL].to_numpy()
    return np.concatenate([[0], np.cumsum((key[1:] != key[:-1]).any(1))])


def _pairs(cell: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of every two rows of one cell, neighbours first."""
    i, apart = np.arange(len(cell)), 0
    while True:
        apart += 1
        i = i[i + apart < len(cell)]
        i = i[cell[i] == cell[i + apart]]
        if not len(i):
            return
        yield i, i + apart


def _with_likely_partner(rows: pd.DataFrame, most: float) -> np.ndarray:
    """Which rows have a similar sketch in their cell."""
    signs = rows[["signs_a", "signs_b"]].to_numpy()
    found = np.zeros(len(rows), dtype=bool)
    for i, j in _pairs(_cell_numbers(rows)):
        open_ = ~(found[i] & found[j])
        i, j = i[open_], j[open_]
        near = np.bitwise_count((signs[i] ^ signs[j]).view(np.uint64)).sum(1) <= most
        found[i[near]] = found[j[near]] = True
    return found


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """Index of the first row that each row reaches over links."""
    own = np.arange(len(linked))
    while True:
        least = np.minimum(own, np.where(linked, own, len(own)).min(1))
        least = least[least]
        if (least == own).all():
            return own
        own = least


def _compare_crowd(ids, copies, upper, unit, codes, code, least_cosine) -> pd.DataFrame | None:
    """Links inside one cell that no earlier common cell has counted."""
    linked = unit @ unit.T >= least_cosine
    np.fill_diagonal(linked, False)
    if upper is not None:  # two blocks of a crowded cell: only links between them
        linked &= upper[:, None] != upper[None, :]
    if not linked.any():
        return None
    some = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(some, some)]
    known, count = np.unique(codes[some], return_counts=True)
    known = known[(count > 1) & (known < code)]
    has = np.zeros((len(some), len(known)), dtype=np.float32)
    if len(known):
        at = np.minimum(np.searchsorted(known, codes[some]), len(known) - 1)
        row, column = np.nonzero(known[at] == codes[some])
        has[row, at[row, column]] = 1
    fresh = linked & (has @ has.T == 0)
    n_links = fresh @ copies[some]
    first = _smallest_reachable(linked)
    return pd.DataFrame({"class_id": ids[some], "n_links": n_links.astype(np.int64), "linked_to": ids[some][first]})


def _compare_small(ids, copies, upper, unit, codes, code, cell, least_cosine) -> pd.DataFrame | None:
    """The same for many small cells at once; ``codes`` has an axis for tables,
    ``upper`` is -1 where all members of a cell are compared."""
    found = []
    for i, j in _pairs(cell):
        linked = np.einsum("ij,ij->i", unit[i], unit[j]) >= least_cosine
        linked &= (upper[i] < 0) | (upper[i] != upper[j])
        found.append((i[linked], j[linked]))
    if not sum(len(i) for i, _ in found):
        return None
    a, b = (np.concatenate(side) for side in zip(*found))
    common = (codes[a][:, :, :, None] == codes[b][:, :, None, :]).any(3)
    fresh = np.where(common, codes[a], np.iinfo(np.int64).max).min((1, 2)) == code[a]
    n_links = np.zeros(len(ids), dtype=np.int64)
    np.add.at(n_links, a[fresh], copies[b[fresh]])
    np.add.at(n_links, b[fresh], copies[a[fresh]])
    first = np.arange(len(ids))
    while True:
        least = first.copy()
        np.minimum.at(least, a, first[b])
        np.minimum.at(least, b, first[a])
        if (least == first).all():
            break
        first = least
    some = np.union1d(a, b)
    return pd.DataFrame({"class_id": ids[some], "n_links": n_links[some], "linked_to": ids[first[some]]})


def _links_in(rows: pd.DataFrame, tables: int, least_cosine: float) -> Iterator[pd.DataFrame | None]:
    """Links inside all cells of ``rows``, whose vectors have one length."""
    rows = rows.assign(number=_cell_numbers(rows))
    crowd = np.bincount(rows["number"])[rows["number"]] > SMALL_CELL
    upper = np.where(rows["low"] == rows["high"], -1, rows["upper"].astype(int))
    unit = np.frombuffer(b"".join(rows["unit"]), dtype=np.float64).reshape(len(rows), -1)
    codes = np.stack(rows["cells"].to_list())
    ids, copies, code, cell = (rows[c].to_numpy() for c in ("class_id", "copies", "cell", "number"))
    small = np.flatnonzero(~crowd)
    if len(small):
        yield _compare_small(ids[small], copies[small], upper[small], unit[small],
                             codes[small].reshape(len(small), tables, -1), code[small], cell[small], least_cosine)
    for n in np.unique(cell[crowd]):
        a, b = np.searchsorted(cell, [n, n + 1])
        yield _compare_crowd(ids[a:b], copies[a:b], upper[a:b] if upper[a] >= 0 else None, unit[a:b], codes[a:b],
                             code[a], least_cosine)


def similar_embeddings(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``, which
    has the columns vec_id and embedding. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable over links,
    ``kept`` marks one vector of each component."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = vectors.where(sound).dropDuplicates(["vec_id"])
    classes = checkpoint(usable.groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")))

    hashing = Hashing.for_size(classes.count(), least_cosine)
    most = most_differing_signs(least_cosine)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                x = np.stack(same["embedding"].to_list())
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                signs = sketches(x)
                yield pd.DataFrame({"class_id": same["class_id"], "copies": same["copies"], "unit": [r.tobytes() for r in x],
                                    "cells": list(cells(x, hashing)), "signs_a": signs[:, 0], "signs_b": signs[:, 1]})

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_cells(batches):
            yield rows.loc[_with_likely_partner(rows, most), ["class_id", "cell"]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_cells(batches):
            for _, same in rows.groupby(rows["unit"].map(len)):
                yield from (f for f in _links_in(same, hashing.tables, least_cosine) if f is not None)

    coded = checkpoint(classes.mapInPandas(
        hashed, "class_id long, copies long, unit binary, cells array<long>, signs_a long, signs_b long"))
    entries = coded.select("class_id", "signs_a", "signs_b", F.explode("cells").alias("cell"))
    entries = split_crowded(entries, "cell", "class_id", CELL_ROWS)
    met = checkpoint(entries.repartition(*CELL).sortWithinPartitions(*CELL)
                     .mapInPandas(likely, "class_id long, cell long").distinct())
    whole = split_crowded(met, "cell", "class_id", CELL_ROWS).join(coded.drop("signs_a", "signs_b"), "class_id")
    found = checkpoint(whole.repartition(*CELL).sortWithinPartitions(*CELL).mapInPandas(
        compare, "class_id long, n_links long, linked_to long"))
    counts = found.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
    parts = connected_components(found.select("class_id", "linked_to"))
    of_class = (classes.join(counts, "class_id", "left").join(parts, F.col("class_id") == F.col("id"), "left")
                .select("embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", "class_id").alias("component_id")))
    linked = usable.join(of_class, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return similar_embeddings(read_table(spark, data_dir, "embeddings"))
