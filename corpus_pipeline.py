"""From raw documents to training shards: the stages of the text pipeline, in order.

Each stage takes the documents that the stage before it kept and returns the
ones it keeps, with the same columns; the last writes token shards and returns
their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pastcast.llm.decontamination import drop_contaminated
from pastcast.llm.jobs import RANKS, vocabulary_path
from pastcast.llm.mixing import sample_mixture
from pastcast.llm.near_duplicates import drop_near_duplicates
from pastcast.llm.toxicity import fit_toxicity, toxicity_score
from pastcast.llm.training_order import write_training_shards
from pastcast.session import fresh_dir, save_table
from pastcast.sources.tables import read_table

MAX_TOXICITY = 0.5
#: Documents that share this much of their shingles count as copies.
COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below MAX_TOXICITY by a model of the labelled ones."""
    machine = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_score(docs, machine) < MAX_TOXICITY)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, COPY_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def draw_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with tempered source, language and topic shares."""
    return sample_mixture(docs)


def write_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token shards in training order; returns the index of their sequences."""
    return write_training_shards(docs, vocabulary_path(RANKS), fresh_dir(spark, "token-shards"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", draw_mixture),
    ("token_output", write_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; every result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), name)
    return docs
