import numpy as np

from pastcast.llm.nearest import nearest_vectors


def test_nearest_equal_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {k: rng.normal(size=24).astype(np.float32).tolist() for k in range(700)}
    vectors |= {k: vectors[0] for k in range(700, 760)}
    odd = {800: None, 801: [0.0] * 24, 802: [float("nan")] * 24, 803: [None, 1.0], 804: []}
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>")
    found = nearest_vectors(rows, rows.where("vec_id % 100 = 0"))
    got = {(r.query_id, r.rank): r.vec_id for r in found.collect()}
    ids, table, hits = np.array(list(vectors)), np.array(list(vectors.values()), np.float64), 0
    for q in range(0, 800, 100):
        distance = np.sqrt(((table - table[ids == q]) ** 2).sum(1))
        best = [i for i in ids[np.lexsort((ids, distance))] if i != q][:10]
        hits += sum(got[q, k + 1] == i for k, i in enumerate(best))
    assert len(got) == 80
    assert hits >= 76
    assert nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0
