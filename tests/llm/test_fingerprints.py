"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash
from helpers import sentence, with_texts

from pastcast.llm import fingerprints
from pastcast.llm.fingerprints import HALVES, fingerprint_of, grow_tree, near_links, shard_links, similar_fingerprints


def plain_fingerprint(text) -> int:
    """The same fingerprint, bit by bit."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict) -> dict:
    """Smallest key that links between near fingerprints reach, by comparing all pairs."""
    label, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


TEXTS = ["", None, " \t\n", "One", "one two", "one two three four", "À la carte 　 café OUI", "x " * 5000, "a\x0bb\x0cc\x1cd e\x85f"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_bits(text):
    assert fingerprint_of(text) % 2**64 == plain_fingerprint(text)


def test_components_equal_brute_force(spark):
    rnd = random.Random(4)
    texts = dict(enumerate(TEXTS))
    for family in range(8):
        base = sentence(rnd, rnd.choice([5, 60, 400])).split()
        for k in range(10):
            copy = list(base)
            for _ in range(k % 4):
                copy[rnd.randrange(len(copy))] = f"edit{rnd.randrange(4)}"
            texts[100 * (family + 1) + k] = " ".join(copy)
    rows = similar_fingerprints(with_texts(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.component_id for r in rows} == groups({i: plain_fingerprint(t) for i, t in texts.items()})


def flipped(rnd, value: int, bits: int) -> int:
    for b in rnd.sample(range(64), bits):
        value ^= 1 << b
    return value


def crowded(rnd, n: int) -> list[int]:
    """Distinct fingerprints, a third of them around one centre, others in chains or alone."""
    centre, out = rnd.getrandbits(64), []
    for k in range(n):
        if k % 3 == 0:
            out.append(flipped(rnd, centre, rnd.randrange(9)))
        elif k % 3 == 1:
            out.append(flipped(rnd, out[rnd.randrange(len(out))], rnd.randrange(6)))
        else:
            out.append(rnd.getrandbits(64))
    return sorted(set(out))


def label_of(links, n) -> list[int]:
    label, changed = list(range(n)), True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_every_near_pair_meets_in_a_shard():
    prints = np.array(crowded(random.Random(8), 3000), dtype=np.uint64)
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1))
    assert len(a) > 1000
    together = np.zeros(len(a), dtype=bool)
    for half in HALVES:
        tree = grow_tree(prints[::8], half, 16)
        assert tree.shards > 10
        member = np.zeros((len(prints), tree.shards), dtype=bool)
        member[tree.deal(prints)] = True
        together |= (member[a] & member[b]).any(axis=1)
    assert together.all()


def test_links_over_many_shards_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD_SAMPLE", 40)
    monkeypatch.setattr(fingerprints, "SHARD_ROWS", 80)
    prints = crowded(random.Random(1), 900)
    place = {int(np.uint64(p).view(np.int64)): i for i, p in enumerate(prints)}
    found = near_links(spark.createDataFrame([(p,) for p in place], "fingerprint long")).collect()
    assert label_of([(place[a], place[b]) for a, b in found], len(prints)) == list(groups(dict(enumerate(prints))).values())


def test_large_shards_are_parted_again(monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD_ROWS", 64)
    prints = crowded(random.Random(2), 900)
    place = {p: i for i, p in enumerate(prints)}
    links = [link for half in HALVES for link in shard_links(np.array(prints, dtype=np.uint64), half).tolist()]
    assert label_of([(place[a], place[b]) for a, b in links], len(prints)) == list(groups(dict(enumerate(prints))).values())


def test_odd_rows(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "only here"), (2, "A  b c d"), (3, "other")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, node int")
    found = similar_fingerprints(docs)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 2), (2, 2), (3, 2), (3, 2), (3, 3)]
    assert similar_fingerprints(docs.limit(0)).count() == 0
