import random
import re

from helpers import sentence, with_texts

from pastcast.llm import decontamination
from pastcast.llm.decontamination import benchmark_matches, drop_contaminated


def brute_force(text, items):
    def split(t):
        return re.findall("[a-z0-9é]+", (t or "").lower())

    words, hit, found = split(text), set(), set()
    for i, item in items:
        item = split(item)
        for j in range(max(1, len(item) - 9) if item else 0):
            window = item[j : j + 10]
            for p in range(len(words) - len(window) + 1):
                if words[p : p + len(window)] == window:
                    hit.update(range(p, p + len(window)))
                    found.add(str(i))
    return len(words), len(hit), sorted(found)


def test_matches_equal_brute_force_in_one_pass_and_in_blocks(spark, monkeypatch):
    rnd = random.Random(1)
    items = [(k, sentence(rnd, 14)) for k in range(6)] + [(7, "short é item"), (8, None), (9, ""), (10, "x x x x x x x x x x x x")]
    texts = {0: None, 1: "", 2: "a Short é, ITEM! and", 3: "x " * 30, 4: items[0][1], 5: sentence(rnd, 9)}
    for k in range(10, 30):
        a, b = rnd.choice(items[:6])[1].split(), rnd.choice(items[:6])[1].split()
        texts[k] = " ".join([*sentence(rnd, 5).split(), *a[rnd.randrange(5) :], *b[: rnd.randrange(15)], "end"])
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {i: brute_force(t, items) for i, t in texts.items()}
    for block in (1_000_000, 20):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        rows = benchmark_matches(with_texts(spark, texts), bench).select("doc_id", "overlap.*").collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == want
    longest = {(m.item_id, m.doc_word, m.n_words) for r in rows if r.doc_id == 4 for m in r.matches}
    assert longest == {("0", 0, 14)}


def test_affected_documents_go_and_columns_stay(spark):
    docs = with_texts(spark, {1: "one two three", 2: "four"})
    bench = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert [r.doc_id for r in drop_contaminated(docs, bench).collect()] == [2]
    assert drop_contaminated(docs, bench.limit(0)).columns == docs.columns
    assert drop_contaminated(docs, bench.limit(0)).count() == 2
