import random

from helpers import sentence, with_texts

from corpus_pipeline import drop_copies
from pastcast.llm import near_duplicates as module
from pastcast.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force(texts: dict, percent: int = 85) -> dict:
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_equal_brute_force(spark):
    rnd = random.Random(3)
    texts = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "ONE  two", 5: "one three"}
    for family in range(6):
        base = sentence(rnd, rnd.choice([7, 40, 120])).split()
        for k in range(12):
            copy = list(base)
            for _ in range(k % 5):
                copy[rnd.randrange(len(copy))] = f"edit{rnd.randrange(4)}"
            texts[100 * (family + 1) + k] = " ".join(copy)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(with_texts(spark, texts)).collect()}
    assert found == brute_force(texts)


def test_members_linked_only_to_each_other_are_found(spark):
    # Two edits away from the shared base, one edit apart: the base links neither.
    rnd = random.Random(9)
    base = sentence(rnd, 100).split()
    texts = {10 + k: " ".join([*base[: 7 * k], f"own{k}", *base[7 * k + 1 :]]) for k in range(12)}
    far = list(base)
    far[20] = far[50] = far[80] = "other"
    texts |= {1: " ".join(base), 90: " ".join(far), 91: " ".join([*far[:-1], "end"])}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(with_texts(spark, texts)).collect()}
    assert found == brute_force(texts)
    assert found[90][1] == found[91][1]


def test_one_document_of_a_group_stays_with_all_columns(spark):
    docs = with_texts(spark, {5: "a b c d e f", 3: "A b c d e f", 7: None, 8: None})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_the_pipeline_drops_copies_from_four_fifths_on(spark):
    # Two edits in 100 words leave 86 of 106 shingles in common, which is 81%.
    base = sentence(random.Random(5), 100).split()
    texts = {1: " ".join(base), 2: " ".join([*base[:30], "own", *base[31:60], "own", *base[61:]])}
    docs = with_texts(spark, texts)
    assert [r.doc_id for r in drop_copies(spark, docs, "").collect()] == [1]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 80).collect()}
    assert found == brute_force(texts, 80)
    assert drop_near_duplicates(docs).count() == 2


def test_a_task_holds_few_texts_and_word_hashes(spark, monkeypatch):
    held, save, setting = {}, module.save_table, "spark.sql.execution.arrow.maxRecordsPerBatch"

    def spy(df, purpose):
        held[purpose] = int(spark.conf.get(setting))
        return save(df, purpose)

    monkeypatch.setattr(module, "save_table", spy)
    before = spark.conf.get(setting)
    near_duplicates(with_texts(spark, {1: "one two", 2: "one two"}))
    assert held["shingle-summaries"] <= 1000 and held["shingle-sets"] <= 1000
    assert spark.conf.get(setting) == before

    hashes = module._WordHashes()
    assert max(len(hashes) for k in range(300_000) if hashes[b"%d" % k]) <= 200_000
