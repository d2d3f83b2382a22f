"""Small documents built inside the tests (all texts are made up for the tests)."""

import random


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice("ba ne ko ri tu sa mo le vi du".split()) + str(rnd.randrange(300)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, linked string, matches int")


def with_texts(spark, texts: dict):
    return documents(spark, [(i, t, None, None, "x", 1) for i, t in texts.items()])
