"""Benchmark decontamination with suffix arrays over the training texts.

Each batch of documents is a shard.  Its words become integer codes (words
that no benchmark item uses share the code 0), and a suffix array sorts the
positions by the words that follow.  Every suffix of every benchmark item is
looked up in it by binary search on its first ``window`` words; hits that
continue each other are joined into the longest verbatim matches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pastcast.llm.shared import Shared
from pastcast.session import save_table

WINDOW = 10
#: Benchmark words searched in one pass; a larger benchmark takes several passes.
BLOCK_WORDS = 2_000_000
#: Characters of text in one suffix array, unless a single document has more.
SHARD_CHARS = 4_000_000

MATCHES = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, A-Z lower-cased."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class TestSuffixes:
    """The suffixes of one block of benchmark items, cut to ``window`` words."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.window = window
        self.codes: dict[bytes, int] = {}
        places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for i, (_, item) in enumerate(items):
            codes = [self.codes.setdefault(w, len(self.codes) + 1) for w in item]
            for j in range(max(1, len(codes) - window + 1) if codes else 0):
                places[tuple(codes[j : j + window])].append((i, j))
        self.places = list(places.values())
        self.lengths = np.array([len(w) for w in places], dtype=np.int64)
        low, high = np.zeros((2, len(places), window), dtype=">u4")
        high[:] = 0xFFFFFFFF
        for k, w in enumerate(places):
            low[k, : len(w)] = high[k, : len(w)] = w
        self.low, self.high = (np.ascontiguousarray(x).view(f"S{4 * window}").ravel() for x in (low, high))

    def search(self, texts: list[list[bytes]]) -> list[list[tuple]]:
        """The longest verbatim matches of each text."""
        found: list[list[tuple]] = [[] for _ in texts]
        if not self.places:
            return found
        get, stream = self.codes.get, []
        starts = np.zeros(len(texts), dtype=np.int64)
        for k, text in enumerate(texts):
            starts[k] = len(stream)
            stream.extend([get(w, 0) for w in text])
            stream.append(0)
        coded = np.array(stream + [0] * self.window, dtype=">u4")
        gaps = np.flatnonzero(coded == 0)
        at = np.flatnonzero(coded)
        at = at[gaps[np.searchsorted(gaps, at)] - at >= self.lengths.min()]
        heads = np.lib.stride_tricks.sliding_window_view(coded, self.window)[at]
        heads = np.ascontiguousarray(heads).view(f"S{4 * self.window}").ravel()
        order = np.argsort(heads, kind="stable")
        suffixes, heads = at[order], heads[order]
        first, last = np.searchsorted(heads, self.low, "left"), np.searchsorted(heads, self.high, "right")
        diagonals: dict[tuple[int, int, int], list[tuple[int, int]]] = defaultdict(list)
        for k in np.flatnonzero(last > first):
            places = suffixes[first[k] : last[k]]
            docs = np.searchsorted(starts, places, "right") - 1
            for doc, place in zip(docs.tolist(), (places - starts[docs]).tolist(), strict=True):
                for item, j in self.places[k]:
                    diagonals[doc, item, place - j].append((place, int(self.lengths[k])))
        for (doc, item, shift), hits in diagonals.items():
            hits.sort()
            begin = end = hits[0][0]
            for place, length in hits:
                if place > max(end - length + 1, begin):
                    found[doc].append((self.ids[item], begin - shift, begin, end - begin))
                    begin = place
                end = place + length
            found[doc].append((self.ids[item], begin - shift, begin, end - begin))
        return found


def _shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        if shard and size + len(text or "") > SHARD_CHARS:
            yield shard
            shard, size = [], 0
        shard.append(words(text))
        size += len(text or "")
    if shard:
        yield shard


def _blocks(benchmark: DataFrame, window: int) -> Iterator[TestSuffixes]:
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        item = words(text)
        if block and size + len(item) > BLOCK_WORDS:
            yield TestSuffixes(block, window)
            block, size = [], 0
        block.append((item_id, item))
        size += len(item)
    yield TestSuffixes(block, window)


def _search(docs: DataFrame, suffixes: TestSuffixes) -> Column:
    shared = Shared(docs.sparkSession, suffixes)

    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for shard in _shards(texts):
            rows.extend(zip(map(len, shard), shared.get().search(shard), strict=True))
        return pd.DataFrame(rows, columns=["n_words", "matches"])

    return F.pandas_udf(search, f"n_words long, matches {MATCHES}")("text")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with one more column, a struct ``overlap``.

    It holds n_words; matches (item_id, item_word, doc_word, n_words of each
    longest verbatim match of at least ``window`` words, or of a whole item
    that is shorter); n_hit, the document's words inside any match; and the
    sorted distinct item_ids.  Null and empty texts have no words and match
    nothing; an item without an id counts for n_hit but is not listed.
    A column named ``overlap`` in the input is replaced.
    """
    parts: list[str] = []
    out = docs.drop("overlap")
    for suffixes in _blocks(benchmark, window):
        if parts:
            out = save_table(out, "searched")
        name = f"__overlap_{len(parts)}"
        out = out.withColumn(name, _search(docs, suffixes))
        parts.append(name)
    matches = F.concat(*[F.col(p).matches for p in parts])
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.n_words).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate(
        spans,
        start,
        lambda s, m: F.struct(
            (s.hit + F.greatest(F.lit(0), m.b - F.greatest(m.a, s.end))).alias("hit"), F.greatest(s.end, m.b).alias("end")
        ),
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform(matches, lambda m: m.item_id), lambda i: i.isNotNull())))
    overlap = F.struct(
        F.col(parts[0]).n_words.alias("n_words"), matches.alias("matches"), covered.hit.alias("n_hit"), items.alias("item_ids")
    )
    return out.withColumn("overlap", overlap).drop(*parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark passage, with their own columns."""
    held = docs.withColumnRenamed("overlap", "__own_overlap")
    clean = benchmark_matches(held, benchmark).where("overlap.n_hit = 0").drop("overlap")
    return clean.withColumnRenamed("__own_overlap", "overlap").select(docs.columns)
