"""Near-duplicate documents by SimHash, searched through vantage-point trees.

Every text becomes a 64-bit fingerprint; texts are linked if their
fingerprints differ in few bits.  Equal fingerprints count as one.  The others
are dealt to shards by a vantage-point tree: a node holds one fingerprint and
a radius, and parts those within the radius from those beyond it.  By the
triangle bound, a partner of a fingerprint beyond the radius can only lie
within it if that fingerprint is at most the searched distance further out, so
only this rim is copied inwards.  Every linked pair then meets in a shard, and
shards are searched independently.

Distances between 64-bit fingerprints crowd around 32, where a rim three bits
wide holds over a quarter of all rows.  Pairs at distance three differ in at
most one bit in one of their halves, so there is one tree for each half: its
nodes may measure that half alone, with a rim of a single bit.

The trees are grown on a bounded sample.  The sample only decides where the
shards part; every fingerprint is dealt out by the finished tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pastcast.llm.near_duplicates import components
from pastcast.session import save_table

SHINGLE_WORDS = 3
SEED = 42
MAX_DISTANCE = 3
#: Rows of a shard to aim at, and how many of them are in the sample.
SHARD_ROWS, SHARD_SAMPLE = 2048, 32
#: Most fingerprints that are sampled; shards grow beyond SHARD_ROWS * MAX_SAMPLE / SHARD_SAMPLE rows.
MAX_SAMPLE = 1 << 19

WHOLE = np.uint64(0xFFFFFFFFFFFFFFFF)
HALVES = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_VANTAGES = 6
_BLOCK = 1 << 20


def fingerprint_of(text: str | None) -> int:
    """The SimHash of a text as a signed number: a bit is set if over half of the shingle hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(SHINGLE_WORDS, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[k : k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes)).view("<i8")[0])


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_of(t) for t in texts], dtype="int64")


def simhash(text: str = "text") -> Column:
    """The fingerprint of a text column as a long; 0 for null and blank texts."""
    return F.pandas_udf(_fingerprints, "long")(text)


@dataclass
class Tree:
    """Nodes of a vantage-point tree; a child below zero is the shard ~child."""

    mask: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray
    rim: np.ndarray
    within: np.ndarray
    beyond: np.ndarray
    shards: int

    def deal(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, shard) of every copy of the fingerprints that the search needs."""
        rows, at, done = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64), []
        if not len(self.mask):
            return rows, at
        while len(rows):
            distance = np.bitwise_count((prints[rows] ^ self.vantage[at]) & self.mask[at]).astype(np.int64)
            inner, outer = distance <= self.radius[at] + self.rim[at], distance > self.radius[at]
            rows, at = np.concatenate([rows[inner], rows[outer]]), np.concatenate([self.within[at[inner]], self.beyond[at[outer]]])
            ended = at < 0
            done.append((rows[ended], ~at[ended]))
            rows, at = rows[~ended], at[~ended]
        return np.concatenate([r for r, _ in done]), np.concatenate([s for _, s in done])


def grow_tree(sample: np.ndarray, half: np.uint64, shard_sample: int, distance: int = MAX_DISTANCE) -> Tree:
    """A tree for pairs that differ in ``distance`` bits, and in half as many within ``half``.

    Every node takes the vantage point, bits and radius that leave the fewest
    comparisons.  A node becomes a shard when it is small or cannot be parted.
    """
    rnd = np.random.default_rng(11)
    nodes: list[list] = []
    todo, shards = [(sample, None)], 0
    while todo:
        here, parent = todo.pop()
        best = None
        if len(here) > shard_sample:
            for vantage in rnd.choice(here, size=min(_VANTAGES, len(here)), replace=False):
                for mask, rim in ((half, distance // 2), (WHOLE, distance)):
                    upto = np.cumsum(np.bincount(np.bitwise_count((here ^ vantage) & mask), minlength=65 + rim)).astype(float)
                    work = upto[rim:] ** 2 + (len(here) - upto[: len(upto) - rim]) ** 2
                    radius = int(work.argmin())
                    if best is None or work[radius] < best[0]:
                        best = work[radius], mask, vantage, radius, rim
        if best is None or best[0] > 0.95 * float(len(here)) ** 2:
            number, shards = ~shards, shards + 1
        else:
            number = len(nodes)
            _, mask, vantage, radius, rim = best
            nodes.append([mask, vantage, radius, rim, 0, 0])
            far = np.bitwise_count((here ^ vantage) & mask).astype(np.int64)
            todo += [(here[far <= radius + rim], (number, 4)), (here[far > radius], (number, 5))]
        if parent:
            nodes[parent[0]][parent[1]] = number
    columns = list(zip(*nodes, strict=True)) or [()] * 6
    kinds = (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64)
    return Tree(*(np.array(c, dtype=k) for c, k in zip(columns, kinds, strict=True)), max(shards, 1))


def _near(some: np.ndarray, others: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Blocks of the table that says which of ``some`` are within ``distance`` of which of ``others``."""
    step = max(1, _BLOCK // max(1, len(others)))
    for k in range(0, len(some), step):
        yield np.bitwise_count(some[k : k + step, None] ^ others[None, :]) <= distance


def star_links(prints: np.ndarray, distance: int = MAX_DISTANCE) -> np.ndarray:
    """Links (fingerprint, centre) that join the distinct fingerprints of a shard as all near pairs would."""
    lonely = np.concatenate([near.sum(axis=1) == 1 for near in _near(prints, prints, distance)])
    left, links = np.sort(prints[~lonely]), []
    while len(left):
        centre, edge, left = left[0], left[:1], left[1:]
        while len(edge):
            met = np.zeros(len(left), dtype=bool)
            for near in _near(edge, left, distance):
                met |= near.any(axis=0)
            edge, left = left[met], left[~met]
            links.append(np.column_stack([edge, np.full_like(edge, centre)]))
    return np.concatenate(links) if links else np.empty((0, 2), dtype=np.uint64)


def shard_links(prints: np.ndarray, half: np.uint64, distance: int = MAX_DISTANCE) -> np.ndarray:
    """The links of one shard; a large one is parted again by a tree of its own."""
    if len(prints) > 4 * SHARD_ROWS:
        sample = np.random.default_rng(5).choice(prints, size=len(prints) // 8, replace=False)
        tree = grow_tree(sample, half, SHARD_ROWS // 8, distance)
        if tree.shards > 1:
            rows, shards = tree.deal(prints)
            order = np.argsort(shards, kind="stable")
            parts = np.split(rows[order], np.flatnonzero(np.diff(shards[order])) + 1)
            return np.concatenate([star_links(prints[p], distance) for p in parts])
    return star_links(prints, distance)


def near_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all pairs within ``distance`` of a table of distinct fingerprints (longs)."""
    n = distinct.count()
    share = min(SHARD_SAMPLE / SHARD_ROWS, MAX_SAMPLE / max(n, 1))
    sample = np.array([r.fingerprint for r in distinct.sample(share, seed=3).select("fingerprint").collect()], dtype=np.int64).view(np.uint64)
    trees = [grow_tree(np.sort(sample), half, SHARD_SAMPLE, distance) for half in HALVES]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch.fingerprint.to_numpy().view(np.uint64)
            for number, tree in enumerate(trees):
                rows, shards = tree.deal(prints)
                yield batch.iloc[rows].assign(tree=number, shard=shards)

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        links = shard_links(rows.fingerprint.to_numpy().view(np.uint64), HALVES[key[0]], distance)
        return pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    dealt = distinct.select("fingerprint").mapInPandas(deal, "fingerprint long, tree int, shard long")
    return dealt.groupBy("tree", "shard").applyInPandas(search, "a long, b long")


def similar_fingerprints(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (long), component_id.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits, and ``component_id`` is the smallest doc_id that links reach.  Null
    and blank texts have the fingerprint 0 and are linked like any other.
    Rows that repeat a doc_id keep one row each.  Rows without a doc_id are
    linked too; a component that has no other rows gets a null id.  Other
    columns are ignored.
    """
    prints = save_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), simhash().alias("fingerprint")), "fingerprints")
    distinct = save_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = components(save_table(near_links(distinct, distance), "fingerprint-links"))
    linked = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = save_table(linked, "fingerprint-components")
    firsts = linked.where("component is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    placed = linked.join(firsts, "component", "left").select("fingerprint", F.coalesce("lowest", "first").alias("component_id"))
    return prints.join(save_table(placed, "fingerprints-placed"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
