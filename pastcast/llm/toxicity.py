"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their first four and five letters,
hashed into buckets.  The machine adds a weight per term and, for every pair
of terms, the inner product of their factors, so it can tell an insult aimed
at a group from the same words apart.  It is fitted on a bounded sample of
labelled rows; scoring reads every whole text in place, without a shuffle.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pastcast.llm.shared import Shared

#: Labelled rows that the machine is fitted on, at most.
TRAINING_ROWS = 12_000
BUCKETS = 1 << 20
#: Buckets that enter the machine: those whose frequency differs most between the classes.
TERMS = 1_024
FACTORS = 4
#: Words whose terms a worker keeps from one text to the next; it keeps them as long as it lives.
KNOWN_WORDS = 200_000

_WORD = re.compile(r"\w+")


def word_buckets(word: str) -> set[int]:
    return {crc32(t.encode("utf-8", "surrogatepass")) % BUCKETS for t in (word, "4 " + word[:4], "5 " + word[:5])}


def _buckets(texts: pd.Series) -> pd.Series:
    found = ({b for w in set(_WORD.findall((t or "").lower())) for b in word_buckets(w)} for t in texts)
    return pd.Series([np.array(sorted(buckets), dtype="<u4").tobytes() for buckets in found], dtype=object)


class FactorizationMachine:
    """Fitted by full-batch Adam on log loss; knows only the buckets in ``columns``."""

    def __init__(self, examples: list[np.ndarray], labels: np.ndarray, steps: int = 150, rate: float = 0.05, decay: float = 1e-4) -> None:
        share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 1e-3
        self.bias = float(np.log(share / (1 - share)))
        by_class = np.zeros((2, BUCKETS), dtype=np.float32)
        for terms, label in zip(examples, labels, strict=True):
            by_class[int(label), terms] += 1
        seen = by_class.sum(0)
        rates = by_class / np.maximum(1, [[np.sum(labels == 0)], [np.sum(labels == 1)]])
        gap = np.abs(rates[1] - rates[0]) * (seen >= 3) / np.sqrt(np.maximum(seen, 1) / max(len(labels), 1))
        kept = np.argsort(-gap, kind="stable")[:TERMS]
        self.columns = {int(b): k for k, b in enumerate(kept[gap[kept] > 0])}
        self.known: dict[str, tuple[int, ...]] = {}
        width = len(self.columns)
        column = np.full(BUCKETS, -1)
        column[list(self.columns)] = list(self.columns.values())
        x = np.zeros((len(labels), width), dtype=np.float32)
        for k, terms in enumerate(examples):
            held = column[terms]
            x[k, held[held >= 0]] = 1
        start = np.random.default_rng(7).normal(0, 0.05, (width, FACTORS))
        table = np.hstack([np.zeros((width, 1)), start]).astype(np.float32)
        first, second = np.zeros_like(table), np.zeros_like(table)
        for step in range(1, steps + 1 if width else 1):
            sums = x @ table
            pairs = (sums[:, 1:] ** 2 - x @ table[:, 1:] ** 2).sum(1) / 2
            error = (_sigmoid(self.bias + sums[:, 0] + pairs) - labels).astype(np.float32) / len(labels)
            gradient = np.empty_like(table)
            gradient[:, 0] = x.T @ error
            gradient[:, 1:] = x.T @ (error[:, None] * sums[:, 1:]) - table[:, 1:] * gradient[:, :1]
            gradient += decay * table
            self.bias -= rate * float(error.sum())
            first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            table -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        self.table = table.astype(np.float64)

    def score(self, text: str | None) -> float:
        held: set[int] = set()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set(_WORD.findall((text or "").lower())):
            columns = self.known.get(word)
            if columns is None:
                columns = self.known[word] = tuple(self.columns[b] for b in word_buckets(word) if b in self.columns)
            held.update(columns)
        rows = self.table[sorted(held)]
        sums = rows.sum(0)
        return float(_sigmoid(self.bias + sums[0] + (sums[1:] ** 2 - (rows[:, 1:] ** 2).sum(0)).sum() / 2))


def _sigmoid(z: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows without an id, text or label, and held-out ids, are not learnt from.
    Without any labelled row every text gets the same score near 0.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out())
    sample = usable.select("doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    found = texts.select("doc_id", F.pandas_udf(_buckets, "binary")("text").alias("terms"), "toxic").toPandas()
    found = found.sort_values("doc_id", kind="stable")
    return FactorizationMachine([np.frombuffer(t, "<u4") for t in found.terms], found.toxic.to_numpy(dtype=np.float64))


def toxicity_score(docs: DataFrame, machine: FactorizationMachine) -> Column:
    """The score (0 to 1) of the ``text`` column; null and empty texts get the score of no terms."""
    shared = Shared(docs.sparkSession, machine)

    def score(texts: pd.Series) -> pd.Series:
        model = shared.get()
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")("text")
