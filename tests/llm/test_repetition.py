"""Periodic runs against a search by definition (all texts are made up for the tests)."""

import hashlib
import random
import time

import pytest

from pastcast.llm import repetition
from pastcast.llm.repetition import periodic_runs, tile_fragments, tiles_of


def plain_runs(words: list) -> list:
    """Every stretch that repeats with a period and cannot be extended, with its smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(6, 4 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words: list, runs: list) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_text(rnd: random.Random) -> str:
    words = []
    while len(words) < rnd.choice([3, 40, 300]):
        part = [rnd.choice("abcdefgh"[: rnd.choice([1, 2, 8])]) for _ in range(rnd.choice([1, 2, 3, 5, 8, 17, 40]))]
        times = rnd.choice([1, 3, 4, 9])
        words += (part * times)[: len(part) * times - rnd.randrange(len(part))]
    return " ".join(words)


def local_runs(words: list) -> list:
    """The runs without Spark: all tiles, then stretches joined as the shuffle does."""
    joined = {}
    for tile in tiles_of([w.encode() for w in words]):
        octave, first, places, codes = tile
        for period, lo, hi in tile_fragments(octave, first, places.tolist(), codes.tolist()):
            joined.setdefault(period, []).append((lo, hi))
    found = {}
    for period, parts in sorted(joined.items()):
        parts, whole = sorted(parts), []
        for lo, hi in parts:
            if whole and lo <= whole[-1][1]:
                whole[-1][1] = max(whole[-1][1], hi)
            else:
                whole.append([lo, hi])
        for lo, hi in whole:
            if hi - lo + period >= max(6, 4 * period):
                found.setdefault((lo, hi - lo + period), period)
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("tile_words", [1, 1024])
def test_tiles_find_every_run(monkeypatch, tile_words):
    monkeypatch.setattr(repetition, "TILE_WORDS", tile_words)
    rnd, total = random.Random(6), 0
    for _ in range(1500):
        words = periodic_text(rnd).split()
        runs = plain_runs(words)
        assert local_runs(words) == runs, words
        total += len(runs)
    assert total > 1000


def test_long_repeats_take_time_in_proportion():
    began = time.monotonic()
    spam = ["buy"] * 200_000 + [str(i % 7) for i in range(200_000)] + [str(i % 30_011) for i in range(150_000)]
    runs = local_runs(spam)
    assert (0, 200_000, 1) in runs and (200_000, 200_000, 7) in runs and runs[-1][2] == 30_011
    assert time.monotonic() - began < 60


def test_documents_equal_plain_search(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "é\tb\x0bc\x0cd\x1ce  f", "no-break space " * 9]
    texts += [periodic_text(rnd) for _ in range(60)] + ["x y z " * 900]
    rows = [(i // 2 if i else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row int").repartition(3)
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed_sha256) for r in periodic_runs(docs).collect()]
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        expected.append((doc_id, runs, hashlib.sha256(plain_collapse(words, runs).encode()).hexdigest()))
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert periodic_runs(docs.limit(0)).count() == 0
