"""Manifests against trees built in plain Python (all documents are made up for the tests)."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pastcast.llm.manifest import check_documents, folded_root, with_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, found string, tree string, rank int"


def sha(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row[0], row[1], row[2], row[3], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list) -> tuple[str, list]:
    """The top digest, and per node its siblings as (before, after) on every level."""
    ways, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            k = place[i]
            run = nodes[k - k % 8 : k - k % 8 + 8]
            way.append(("".join(run[: k % 8]), "".join(run[k % 8 + 1 :])))
            place[i] = k // 8
        nodes = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], ways


def expected(rows: list) -> list:
    order = lambda r: (r[2] is not None, (r[2] or "").encode())
    least = lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))
    groups = [sorted(g, key=least) for _, g in groupby(sorted(rows, key=order), key=order)]
    trees = [tree([leaf(r, r[4]) for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    out = []
    for group, (subroot, ways), above in zip(groups, trees, upper, strict=True):
        for r, way in zip(group, ways, strict=True):
            node = leaf(r, r[5])
            for before, after in way + above:
                node = sha(before, node, after)
            proof = sha(*(b + a for b, a in way + above))
            out.append((r[0], leaf(r, r[4]), subroot, root, proof, node, node == root))
    return out


def document(i, lang, text, found=None):
    return (i, f"s{i and i % 3}", lang, len(text or ""), text, text if found is None else found, "x", 1)


CASES = {
    "one": [document(5, None, None)],
    "one language": [document(i, "de", f"text {i}") for i in range(9)],
    "sizes around full runs": [document(i * 7 % 5000, lang, f"Ä text {i}") for lang, n in {"a": 1, "b": 8, "c": 9, "d": 64, "e": 65, "f": 130}.items() for i in range(n)],
    "many languages": [document(i, f"l{i % 11}", "same") for i in range(60)],
    "odd": [document(1, None, "x"), document(2, "", None), document(None, "", ""), document(3, "é", "a"), document(3, "é", "a"), document(3, "é", "b"), document(4, "z", "Tampered", "tampered")],
}


@pytest.mark.parametrize("case", CASES)
def test_equals_plain_trees(spark, case):
    rows = CASES[case]
    found = check_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), "found").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))
    assert {r.doc_id for r in found if not r.verified} == {r[0] for r in rows if r[4] != r[5]}


def test_no_rows(spark):
    assert check_documents(spark.createDataFrame([], SCHEMA), "found").collect() == []


def test_a_proof_depends_on_every_sibling(spark):
    rows = spark.range(70).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proven = with_proofs(rows)
    assert proven.where(folded_root("leaf") != F.col("root")).isEmpty()
    swapped = F.transform("way", lambda s: F.struct(s["after"].alias("before"), s["before"].alias("after")))
    assert proven.withColumn("way", swapped).where(folded_root("leaf") == F.col("root")).isEmpty()
