import random

from helpers import sentence, with_texts

from pastcast.llm.toxicity import fit_toxicity, held_out, toxicity_score


def test_held_out_documents_are_told_apart(spark):
    rnd, texts, labels = random.Random(5), {}, []
    for i in range(600):
        toxic = i % 4 == 0
        # "foul" words are harmless alone; made up for the test.
        extra = ["fouling group"] if toxic else [rnd.choice(["fouling", "group", ""])]
        texts[i] = sentence(rnd, 30) + " " + " ".join(extra)
        labels.append((i, int(toxic)))
    labels += [(None, 1), (700, None), (701, 1)]
    texts |= {701: None, 702: ""}
    docs, labels = with_texts(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = docs.select("doc_id", held_out().alias("h"), toxicity_score(docs, fit_toxicity(docs, labels)).alias("s")).collect()
    test = [(r.s >= 0.5) == (r.doc_id % 4 == 0) for r in scored if r.h and r.doc_id < 600]
    assert len(test) > 80
    assert sum(test) / len(test) > 0.9
    assert all(0 <= r.s <= 1 for r in scored)


def test_without_labels_every_text_scores_low(spark):
    docs = with_texts(spark, {1: "a", 2: None})
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.s < 0.5 for r in docs.select(toxicity_score(docs, fit_toxicity(docs, none)).alias("s")).collect())
