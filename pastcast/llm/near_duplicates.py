"""Near-duplicate documents by MinHash over five-word shingles.

Every document's shingle set is summarised by one-permutation hashing: the
hash range is cut into bins and each bin keeps its smallest shingle hash;
empty bins borrow from randomly probed full ones (optimal densification).
Bands of consecutive bins are the bucket keys.

1. Documents with equal sets form one class, represented by its smallest id,
   so exact copies never meet in a bucket.
2. A bucket of representatives becomes a star: each member is paired with one
   centre, the member that shares the most buckets with others (in a family
   of edited copies that is the text they were edited from).  Pair counts are
   linear in the bucket sizes.
3. Pairs are confirmed on the full shingle sets.
4. A member that its centre does not confirm may still be linked to another
   member.  Such a pair differs from the centre in many of the same shingles,
   so it is found through these, and no link inside a bucket is lost.
5. Components spread their smallest id over the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pastcast.session import save_table, session_setting

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 4
BINS = BANDS * BAND_ROWS
THRESHOLD_PERCENT = 85
#: Words whose hashes a task keeps.
KNOWN_WORDS = 200_000
#: Texts that a task holds at a time, with their sets.
TEXTS = "1000"

_BOUNDS = np.array([(i << 64) // BINS for i in range(BINS)], dtype=np.uint64)
_PROBES = np.random.default_rng(20).integers(0, BINS, size=(64 * BINS, BINS))
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of the words seen so far; emptied when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _ODD
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; the whole text is one if it is shorter."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.array([hashes[w] for w in words], dtype=np.uint64)
    width = min(SHINGLE_WORDS, len(codes))
    n = len(codes) - width + 1
    h = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        h = _mix(h + codes[k : k + n])
    return np.unique(h)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket keys of a non-empty set."""
    first = np.searchsorted(shingles, _BOUNDS)
    full = first < np.append(first[1:], len(shingles))
    signature = shingles[np.minimum(first, len(shingles) - 1)]
    source, missing, probe = np.arange(BINS), np.flatnonzero(~full), 0
    while len(missing):
        source[missing] = _PROBES[probe % len(_PROBES), missing]
        missing, probe = missing[~full[source[missing]]], probe + 1
    rows = signature[source].reshape(BANDS, BAND_ROWS)
    h = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        h = _mix(h + rows[:, k])
    return h.view(np.int64)


SUMMARY = "n_shingles long, set_key binary, bands array<long>"


def _summary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for texts in batches:
        sets = (shingle_set(text, hashes) for text in texts)
        rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(s)) if len(s) else (0, None, None) for s in sets]
        yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])


def _shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    hashes = _WordHashes()
    for texts in batches:
        yield pd.Series([shingle_set(t, hashes).view(np.int64) for t in texts], dtype=object)


def _save_from_texts(df: DataFrame, purpose: str) -> DataFrame:
    """``save_table`` for a table computed from whole texts, in batches of bounded memory."""
    with session_setting(df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS):
        return save_table(df, purpose)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the shingle sets of both sides to pairs (rep, centre)."""
    other = sets.select(F.col("rep").alias("centre"), F.col("shingles").alias("centre_set"))
    return pairs.join(sets, "rep").join(other, "centre")


def _confirm(pairs: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Add ``linked`` to pairs (rep, centre): whether the full sets reach the threshold."""
    common = F.size(F.array_intersect("shingles", "centre_set"))
    union = F.size("shingles") + F.size("centre_set") - common
    return _with_sets(pairs, sets).select("rep", "centre", (100 * common >= threshold_percent * union).alias("linked"))


def _missed_pairs(tested: DataFrame, sets: DataFrame, found: DataFrame, threshold_percent: int) -> DataFrame:
    """Pairs that may be linked although the centre of their star does not link both.

    Linked sets differ in at most rest / whole of their summed sizes.  Write
    D(x) for the shingles in which x and the centre differ.  Two members reach
    the threshold just when D(x) and D(y) have at least
    (need(x) + need(y)) / (2 * whole) elements in common, and that is more than
    none unless the centre links both.  A member's differences are put in order,
    rarest in the star first, and numbered from the end (``left``).  At the
    first one that x and y share, both numbers are no smaller than what they
    have in common, so other meetings are not paired.
    """
    whole, rest = 100 + threshold_percent, 100 - threshold_percent
    hard = tested.where("not linked").select("centre").distinct()
    near = _with_sets(tested.join(hard, "centre", "left_semi"), sets)
    near = near.join(found.select(F.col("node").alias("rep"), "component"), "rep", "left")
    own, lacked = F.array_except("shingles", "centre_set"), F.array_except("centre_set", "shingles")
    need = whole * (F.size(own) + F.size(lacked)) - rest * F.size("shingles")
    member = F.struct("rep", F.coalesce("component", "rep").alias("component"), "linked", need.alias("need"))
    near = save_table(near.select("centre", member.alias("m"), own.alias("own"), lacked.alias("lacked")), "star-differences")

    alone = near.select("centre", "m", F.lit(True).alias("is_own"), F.explode("own").alias("shingle"))
    differences = alone.union(near.select("centre", "m", F.lit(False), F.explode("lacked")))
    met = ["centre", "is_own", "shingle"]
    shared = differences.groupBy(*met).agg(F.count("*").alias("members")).where("members > 1")
    from_the_end = Window.partitionBy("centre", "m.rep").orderBy(F.desc("members"), "is_own", "shingle")
    placed = save_table(differences.join(shared, met).select(*met, "m", F.row_number().over(from_the_end).alias("left")), "shared-differences")

    one = placed.where("not m.linked").select(*met, F.col("m").alias("x"), F.col("left").alias("left_x"))
    other = placed.select(*met, F.col("m").alias("y"), F.col("left").alias("left_y"))
    enough = 2 * whole * F.least("left_x", "left_y") >= F.col("x.need") + F.col("y.need")
    pairs = one.join(other, met).where(enough & F.expr("x.component <> y.component and (y.linked or x.rep < y.rep)"))
    return pairs.select(F.least("x.rep", "y.rep").alias("rep"), F.greatest("x.rep", "y.rep").alias("centre")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); the component is its smallest node.

    Each round takes the smallest label among a node's neighbours, then that
    label's own label, until nothing changes.
    """
    both = save_table(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = save_table(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, "a").select("a", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("a").alias("via"), F.col("label").alias("further"))
        new = save_table(step.join(jump, "via").select("a", "old", F.least("via", "further").alias("label")), "labels")
        labels = new.select("a", "label")
        if new.where("old <> label").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))


def near_duplicates(docs: DataFrame, threshold_percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets share ``threshold_percent`` of their union.
    ``component_id`` is the smallest doc_id that confirmed links reach, and
    ``kept`` marks that document.  Null and blank texts have no shingles and
    are linked with nothing.  Rows that repeat a doc_id count as copies of one
    document.  Other columns are ignored.
    """
    summary = docs.select("doc_id", F.pandas_udf(_summary, SUMMARY)("text").alias("s")).select("doc_id", "s.*")
    own_key = F.coalesce("set_key", F.encode(F.concat(F.lit("document "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), "utf-8"))
    summary = _save_from_texts(summary.withColumn("set_key", own_key), "shingle-summaries")

    classes = summary.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    classes = save_table(classes, "copy-classes")
    reps = summary.where("bands is not null").join(
        classes.select(F.col("rep").alias("doc_id"), F.col("set_key").alias("class_key")), "doc_id", "left_semi"
    )
    spread = reps.select(F.col("doc_id").alias("rep"), F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = save_table(spread.join(shared, "bucket"), "buckets")

    degree = members.groupBy("rep").agg(F.sum("size").alias("degree"))
    centre = F.max(F.struct("degree", (-F.col("rep")).alias("rank")))
    centres = members.join(degree, "rep").groupBy("bucket").agg(centre.alias("c"))
    stars = members.join(centres.select("bucket", (-F.col("c.rank")).alias("centre")), "bucket")
    stars = stars.where("rep <> centre").select("rep", "centre").distinct()

    members_of_any = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(members_of_any, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = _save_from_texts(texts.select(F.col("doc_id").alias("rep"), F.pandas_udf(_shingles, "array<long>")("text").alias("shingles")), "shingle-sets")

    tested = save_table(_confirm(stars, sets, threshold_percent), "star-pairs")
    links = tested.where("linked").select(F.col("rep").alias("a"), F.col("centre").alias("b"))
    found = components(links)
    missed = _missed_pairs(tested, sets, found, threshold_percent)
    more = save_table(_confirm(missed, sets, threshold_percent).where("linked"), "further-pairs")
    if not more.isEmpty():
        found = components(links.union(more.select("rep", "centre")))

    placed_classes = classes.join(found.withColumnRenamed("node", "rep"), "rep", "left")
    by_key = save_table(placed_classes.select("set_key", F.coalesce("component", "rep").alias("component_id")), "classes-placed")
    result = summary.select("doc_id", "n_shingles", "set_key").join(by_key, "set_key")
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold_percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The documents with one of each group of near copies, all columns kept."""
    dropped = near_duplicates(docs, threshold_percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
