"""Filtering operators return the documents' own columns, whatever their names (texts are made up for the tests)."""

from pyspark.sql import functions as F

from helpers import with_texts

from pastcast.llm.decontamination import drop_contaminated
from pastcast.llm.mixing import sample_mixture


def test_own_columns_keep_their_values(spark):
    leak = "one two three four five six seven eight nine ten"
    docs = with_texts(spark, {1: "clean text", 2: f"so {leak} it is", 3: None}).withColumns({"overlap": F.lit("mine"), "mix": F.col("doc_id")})
    benchmark = spark.createDataFrame([("a", leak)], "item_id string, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.overlap) for r in kept.collect()) == [(1, "mine"), (3, "mine")]
    drawn = sample_mixture(docs)
    assert drawn.columns == docs.columns
    assert all(r.mix == r.doc_id for r in drawn.collect())
