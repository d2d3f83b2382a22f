import pytest
from helpers import documents

from pastcast.llm.mixing import mixing_probabilities, sample_mixture


def test_expected_token_shares_meet_the_targets(spark):
    rows = [(k, "word " * (1 + k % 7), ["en", "de"][k % 3 == 0], ["web", "books", None][k % 5 % 3], "x", 1) for k in range(3000)]
    docs = documents(spark, [*rows, (9000, None, "en", "web", "x", 1), (9001, "", "en", "web", "x", 1)])
    wanted = {"lang": {"en": 0.5, "de": 0.5}, "source": {"web": 0.6, "books": 0.3, "(none)": 0.1}}
    mixed = mixing_probabilities(docs, wanted).select("mix.*").toPandas()
    for margin, shares in wanted.items():
        held = (mixed.tokens * mixed.probability).groupby(mixed[margin]).sum()
        assert (held / held.sum()).to_dict() == pytest.approx(shares, abs=1e-6)
    drawn = mixed[mixed.kept]
    assert drawn.tokens.sum() == pytest.approx((mixed.tokens * mixed.probability).sum(), rel=0.1)
    assert mixed.probability.max() == pytest.approx(1)


def test_a_stray_row_does_not_shrink_the_sample(spark):
    rows = [(k, "word " * 500, ["en", "de"][k % 3 == 0], ["web", "books"][k % 2], "x", 1) for k in range(2000)]
    docs = documents(spark, [*rows, (9000, "write to a@b.c", "xx", "stray", "x", 1)])
    mixed = mixing_probabilities(docs).select("mix.*").toPandas()
    assert (mixed.tokens * mixed.probability).sum() / mixed.tokens.sum() > 0.49
    assert mixed.probability[mixed.source == "stray"].item() == pytest.approx(1)


def test_given_targets_are_met_beside_a_stray_language(spark):
    rows = [(k, "word " * 500, ["en", "de"][k % 3 == 0], ["web", "books"][k % 10 == 0], "x", 1) for k in range(2000)]
    docs = documents(spark, [*rows, (9000, "write to a@b.c", "xx", "web", "x", 1)])
    mixed = mixing_probabilities(docs, {"source": {"web": 0.7, "books": 0.3}}).select("mix.*").toPandas()
    held = (mixed.tokens * mixed.probability).groupby(mixed.source).sum()
    assert (held / held.sum()).to_dict() == pytest.approx({"web": 0.7, "books": 0.3}, abs=1e-6)
    assert held.sum() / mixed.tokens.sum() > 0.2


def test_many_cells_are_raked_in_tables_with_the_same_result(spark):
    rows = [(k, "word " * (1 + k % 7), ["en", "de"][k % 3 == 0], f"site{k % 40 % 23}", "x", 1) for k in range(600)]
    docs = documents(spark, [*rows, (9000, "write to a@b.c", "xx", "stray", "x", 1), (9001, None, "yy", "none", "x", 1)])
    targets = {"lang": {"en": 0.5, "de": 0.5, "fr": 0.2}}
    local, stored = (
        {r.doc_id: r.mix.probability for r in mixing_probabilities(docs, targets, local_cells=n).select("doc_id", "mix").collect()} for n in (1000, 10)
    )
    assert len(stored) == len(rows) + 2
    assert stored == pytest.approx(local, abs=1e-6)


def test_empty_tables_and_texts(spark):
    docs = documents(spark, [(1, None, None, None, None, None)])
    assert sample_mixture(docs).count() == 0
    assert sample_mixture(docs.limit(0)).columns == docs.columns
