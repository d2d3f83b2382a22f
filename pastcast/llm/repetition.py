"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run of period q is a longest stretch whose words equal those q places
further on, four periods long or more.  Periods are searched by octave, from P
to 2P - 1, at boundaries 2P words apart:

1. A run of an octave holds a boundary whose next P words return after one
   period, as do those beside them.  Hashes of P words, built by doubling, find
   such boundaries.  A
   document is exploded into the tiles around them, one set per octave, and
   tiles overlap by what an octave's periods need.
2. Tiles are solved independently, wherever they are.  Z-functions at a
   boundary, forwards and backwards, tell for all periods at once how far the
   words around it repeat.
3. These fragments are shuffled by document and period, and overlapping ones
   are stitched to whole runs.

Documents without such a boundary have no run and are finished at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pastcast.session import save_table

#: Shortest run in periods and in words.
MIN_PERIODS, MIN_WORDS = 4, 6
#: Fewest words between the first and the last boundary of a tile, and boundaries in a tile of long periods.
TILE_WORDS, TILE_BOUNDARIES = 1024, 4

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
TILES = "array<struct<octave: int, first: bigint, boundaries: array<int>, words: array<int>>>"


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = (left ^ (left >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + right
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def boundaries(words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Per octave the places whose next P words return after P to 2P - 1 words, with as many blocks around as a run has.

    Left out are places around which everything repeats with a shorter period
    than P: periods of this octave are multiples of it there.
    """
    n, octave = len(words), 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=n).view(np.uint64)
    shorter = np.zeros(n, dtype=np.int64)

    def equal(at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the P words at these places return after a period."""
        inside = (at >= 0) & (at + period < len(hashes))
        at = np.where(inside, at, 0)
        return inside & (hashes[at] == hashes[np.where(inside, at + period, 0)])

    while MIN_PERIODS << octave <= n:
        p = 1 << octave
        blocks = np.append(hashes, np.zeros(-len(hashes) % (2 * p), dtype=np.uint64)).reshape(-1, 2, p)
        shorter = shorter[::2][: len(blocks)]
        row, offset = np.nonzero(blocks[:, 1] == blocks[:, 0, :1])
        if len(row):
            at, period = row * 2 * p, p + offset
            returned = np.maximum(MIN_PERIODS * period, MIN_WORDS) - period
            missing = (returned + 1) // p - 1 - equal(at, period)
            for step in (p, -p):
                joined = np.ones(len(at), dtype=bool)
                for k in range(1, 5):
                    joined &= equal(at + k * step, period)
                    missing -= joined
            row, first = np.unique(row[missing <= 0], return_index=True)
            at, period = row * 2 * p, shorter[row]
            shorter[row] = np.where(period > 0, period, (p + offset)[missing <= 0][first])
            begin, end = np.maximum(at - 2 * p, 0), np.minimum(at + 5 * p, n)
            same = (period > 0) & equal(end - period - p, period)
            for k in range(6):
                same &= equal(np.minimum(begin + k * p, end - period - p), period)
            if not same.all():
                yield octave, at[~same]
        hashes = _pair_hash(hashes[:-p], hashes[p:])
        octave += 1


def tiles_of(words: list[bytes]) -> list[tuple]:
    """(octave, first, boundaries, words) of the tiles that may hold a part of a run; ``first`` is the place of the tile."""
    tiles, codes = [], None
    for octave, places in boundaries(words):
        if codes is None:
            numbers: dict[bytes, int] = {}
            codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int32)
        p = 1 << octave
        group = places // max(TILE_WORDS, 2 * p * TILE_BOUNDARIES)
        for part in np.split(places, np.flatnonzero(np.diff(group)) + 1):
            first = max(0, int(part[0]) - 2 * p)
            tiles.append((octave, first, (part - first).astype(np.int32), codes[first : int(part[-1]) + 5 * p]))
    return tiles


def z_function(s: list[int]) -> list[int]:
    """How many items from each place on equal those from the beginning on."""
    n, left, right = len(s), 0, 0
    z = [0] * n
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def boundary_fragments(words: list[int], at: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """(period, lo, hi): the words lo to hi - 1 around ``at`` equal those one period on, as far as the tile needs.

    Only periods of the octave that may belong to a run: the words returned to
    span two periods or more, and do not repeat with a shorter period.
    """
    p = 1 << octave
    before, after = words[max(0, at - 2 * p) : at][::-1], words[at : at + 5 * p]
    ahead = z_function(after)
    mirrored = after[: 2 * p - 1][::-1]
    back = z_function([*before, -1, *mirrored, *before])

    def reach(period: int) -> tuple[int, int]:
        return back[len(before) + 1 + len(mirrored) - period], ahead[period]

    base = next((q for q in range(1, min(p, len(after))) if q + ahead[q] >= 2 * p), 0)
    base_left, base_right = reach(base) if base else (0, 0)
    for period in range(p, min(2 * p, len(after))):
        if ahead[period] < p:
            continue
        left, right = reach(period)
        multiple = base and period % base == 0 and base_left >= left and base_right + base >= right + period
        if left + right >= period and not multiple:
            yield period, at - left, at + right


def tile_fragments(octave: int, first: int, places: list[int], words: list[int]) -> list[tuple[int, int, int]]:
    """The fragments of a tile in places of its document, overlapping ones joined."""
    open_ones: dict[int, list[int]] = {}
    done = []
    for at in places:
        for period, lo, hi in boundary_fragments(words, at, octave):
            last = open_ones.get(period)
            if last and lo <= last[1]:
                last[1] = max(last[1], hi)
                continue
            if last:
                done.append((period, first + last[0], first + last[1]))
            open_ones[period] = [lo, hi]
    return done + [(period, first + lo, first + hi) for period, (lo, hi) in open_ones.items()]


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = words_of(text)
        tiles = tiles_of(words)
        rows.append((text, None, tiles) if tiles else (None, hashlib.sha256(b" ".join(words)).hexdigest(), None))
    return pd.DataFrame(rows, columns=["text", "plain", "tiles"])


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [
            (row, *fragment)
            for row, octave, first, places, words in batch.itertuples(index=False)
            for fragment in tile_fragments(octave, first, places.tolist(), words.tolist())
        ]
        yield pd.DataFrame(found, columns=["row", "period", "lo", "hi"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """(row, runs): the runs that overlapping fragments of a document and period make up, by start."""
    order = Window.partitionBy("row", "period").orderBy("lo", "hi")
    reached = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = fragments.withColumn("begins", F.coalesce(F.col("lo") > reached, F.lit(True)).cast("int"))
    stretch = F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    whole = begins.withColumn("stretch", stretch).groupBy("row", "period", "stretch").agg(F.min("lo").alias("start"), F.max("hi").alias("hi"))
    runs = whole.withColumn("length", F.col("hi") - F.col("start") + F.col("period"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period")))
    runs = runs.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def _collapse(texts: pd.Series, runs: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, runs, strict=True):
        words = words_of(text)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for run in found if found is not None else ():
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        kept = np.flatnonzero(change.cumsum()[:-1] == 0).tolist()
        out.append(b" ".join([words[k] for k in kept]).decode("utf-8", "surrogatepass"))
    return pd.Series(out, dtype=object)


def collapsed(text: str = "text", runs: str = "runs") -> Column:
    """The words of a text joined by one space, of every run only its first period."""
    return F.pandas_udf(_collapse, "string")(text, runs)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, runs (start, length, period; by start) and collapsed_sha256.

    ``collapsed_sha256`` is the digest of the text that ``collapsed`` gives.
    Null and blank texts have no words, and so the digest of an empty text.
    Repeated rows and rows without a doc_id are treated like any other, and
    other columns are ignored.
    """
    scan = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.pandas_udf(_scan, f"text string, plain string, tiles {TILES}")("text").alias("s"))
    scan = save_table(scan.select("doc_id", "row", "s.*"), "repetition-tiles")
    tiles = scan.where("tiles is not null").select("row", F.inline("tiles")).repartition("row", "octave", "first")
    runs = _stitched(tiles.mapInPandas(_solve, "row long, period long, lo long, hi long"))

    none = F.array().cast(RUNS)
    held = scan.where("tiles is not null").select("doc_id", "row", "text").join(save_table(runs, "periodic-runs"), "row", "left")
    held = held.select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    free = scan.where("tiles is null").select("doc_id", none.alias("runs"), F.col("plain").alias("collapsed_sha256"))
    return free.union(held.select("doc_id", "runs", F.sha2(collapsed(), 256)))
