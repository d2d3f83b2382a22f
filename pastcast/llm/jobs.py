"""The text-preparation queries: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast.llm.decontamination import benchmark_matches
from pastcast.llm.fingerprints import similar_fingerprints
from pastcast.llm.mixing import mixing_probabilities
from pastcast.llm.near_duplicates import near_duplicates
from pastcast.llm.nearest import nearest_vectors
from pastcast.llm.page_text import main_text
from pastcast.llm.secrets import find_secrets
from pastcast.llm.token_counts import token_count
from pastcast.llm.toxicity import fit_toxicity, held_out, toxicity_score
from pastcast.llm.training_order import write_training_shards
from pastcast.llm.url_filter import BLOCK_WORDS, judge_urls, site_rule, word_rule
from pastcast.session import fresh_dir
from pastcast.sources.tables import read_table, spread_if_narrow

SITE_RULES = (
    site_rule(True, "org/"),
    site_rule(False, "example.org/es/"),
    site_rule(False, "example.org/en/1"),
    site_rule(True, "com/fr/"),
    site_rule(False, "com/de/"),
)
TOKEN_LIMIT = 512
VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_if_narrow(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def vocabulary_path(name: str, vocabulary_dir: str | None = None) -> str:
    """A vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    docs = _documents(spark, data_dir)
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.matches",
    )


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict under the site and word rules."""
    rules = [*SITE_RULES, *(word_rule(False, w) for w in BLOCK_WORDS)]
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_duplicates(_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds the context limit."""
    path = vocabulary_path(VOCABULARY, vocabulary_dir)
    docs = _documents(spark, data_dir)
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixture_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cell, its probability in the mixture, and whether it is drawn."""
    docs = spread_if_narrow(read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text"))
    return mixing_probabilities(docs).select("doc_id", "mix.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels of four fifths of them."""
    docs = _documents(spark, data_dir)
    machine = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs, machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def training_shards(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token shards of all documents in training order, and the index of their sequences."""
    path = vocabulary_path(RANKS, vocabulary_dir)
    return write_training_shards(_documents(spark, data_dir), path, fresh_dir(spark, "token-shards"))


def document_secrets(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Every document's secrets, counted and located."""
    found = find_secrets(spark, vocabulary_path(RANKS, vocabulary_dir)).alias("f")
    return _documents(spark, data_dir).select("doc_id", found).select(
        "doc_id", "f.n_assign", "f.n_access", "f.n_hex", F.sha2("f.base", 256).alias("base_sha256"), "f.spans"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text(spread_if_narrow(read_table(spark, data_dir, "pages")))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash as 16 hexadecimal digits, and its group of near fingerprints."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return similar_fingerprints(_documents(spark, data_dir)).withColumn("fingerprint", digits)
