"""Mix sources to target weights by iterative proportional fitting.

Documents are counted into cells (source, language, topic) by their tokens.
Raking scales the cells until each margin has its target shares.  The factor
of a cell times the share of tokens to sample is the probability to keep a
document.  A cell cannot give more than all its documents, so a rare one would
hold the whole sample down; it is kept whole instead, and the others are raked
to make up for it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pastcast.session import save_table

MARGINS = ("source", "lang", "topic")
NONE = "(none)"
#: Up to so many cells are raked on the driver; more stay in Spark tables.
LOCAL_CELLS = 50_000
#: Factors without a limit, and how far one may grow beyond its limit while raking.
UNLIMITED, SATURATED = 1e100, 1e9

#: The first topic whose pattern a text has; the rest is prose.
TOPIC_PATTERNS = {
    "legal": r"(?i)licen[sc]e|copyright|all rights reserved",
    "technical": r"(?i)(password|secret|token|api_?key)[\"']?\s*[:=]|[0-9a-f]{24,}",
    "contact": r"\w@[\w-]+\.\w",
}


def topic_of(text: Column) -> Column:
    topic = F.lit("prose")
    for name, pattern in reversed(TOPIC_PATTERNS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def tempered(shares: pd.Series, power: float) -> pd.Series:
    """Shares raised to ``power``: under 1 they move towards equal weights."""
    raised = shares**power
    return raised / raised.sum()


def rake(
    cells: pd.DataFrame, targets: dict[str, pd.Series], most: float = UNLIMITED, rounds: int = 200, tolerance: float = 1e-9
) -> pd.Series:
    """The factor of every cell, up to ``most``, after proportional fitting of ``tokens`` to the target shares.

    A target value without tokens is left out and the others are scaled up; a
    value without a target keeps no tokens.  If the margins contradict each
    other, the last one is met exactly and the others as nearly as the rounds
    bring them.
    """
    share = cells.tokens / cells.tokens.sum()
    factor = (share > 0).astype(float)
    for _ in range(rounds):
        before = factor.clip(upper=most)
        for margin, wanted in targets.items():
            held = (share * factor.clip(upper=most)).groupby(cells[margin]).sum()
            wanted = wanted.reindex(held.index).fillna(0.0).where(held > 0, 0.0)
            factor = factor * cells[margin].map(wanted / wanted.sum() / held.where(held > 0, 1.0))
            factor = factor.clip(upper=most * SATURATED)
        if (share * (factor.clip(upper=most) - before)).abs().max() < tolerance:
            break
    return factor.clip(upper=most)


def largest_gap(cells: pd.DataFrame, factor: pd.Series, targets: dict[str, pd.Series]) -> float:
    """The largest difference between a target share and the share that the factors give."""
    gaps = [0.0]
    for margin, wanted in targets.items():
        held = (cells.tokens * factor).groupby(cells[margin]).sum()
        wanted = wanted.reindex(held.index).fillna(0.0)
        gaps.append((held / held.sum() - wanted / wanted.sum()).abs().max())
    return max(gaps)


class LocalCells:
    """Cells on the driver, with targets for every margin."""

    def __init__(self, cells: DataFrame, given: dict[str, dict[str, float]], power: float) -> None:
        self.spark, self.cells, self.given = cells.sparkSession, cells.toPandas().sort_values(list(MARGINS), ignore_index=True), given
        total = self.cells.tokens.sum()
        self.targets = {m: tempered(self.cells.groupby(m).tokens.sum() / total, power) for m in MARGINS if m not in given}
        self.targets |= {m: pd.Series(shares, dtype=float) for m, shares in given.items()}

    def rake(self, most: float = UNLIMITED) -> pd.Series:
        return rake(self.cells, self.targets, most)

    def highest(self, factor: pd.Series) -> float:
        return factor.max()

    def gap(self, factor: pd.Series) -> float:
        return largest_gap(self.cells, factor, {m: self.targets[m] for m in self.given})

    def table(self, factor: pd.Series, scale: float) -> DataFrame:
        placed = self.cells[list(MARGINS)].assign(probability=(factor * scale).astype(float))
        return F.broadcast(self.spark.createDataFrame(placed, "source string, lang string, topic string, probability double"))


class StoredCells:
    """The same for any number of cells: they stay in Spark tables, and every step of the raking is a job."""

    def __init__(self, cells: DataFrame, given: dict[str, dict[str, float]], power: float) -> None:
        total = cells.agg(F.sum("tokens")).first()[0]
        self.cells, self.given = cells.where("tokens > 0").select(*MARGINS, (F.col("tokens") / total).alias("share")), given
        self.targets = {}
        for margin in [*(m for m in MARGINS if m not in given), *given]:
            if margin in given:
                wanted = cells.sparkSession.createDataFrame([(v, float(x)) for v, x in given[margin].items()], f"{margin} string, wanted double")
            else:
                wanted = self.cells.groupBy(margin).agg(F.pow(F.sum("share"), F.lit(power)).alias("wanted"))
            self.targets[margin] = save_table(wanted, "mixture-targets")

    def _held(self, cells: DataFrame, margin: str, most: float) -> DataFrame:
        """Per value of the margin: the share it holds, and the one it should hold."""
        held = cells.groupBy(margin).agg(F.sum(F.col("share") * F.least("factor", F.lit(most))).alias("held"))
        held = held.where("held > 0").join(self.targets[margin], margin, "left").na.fill(0.0, ["wanted"])
        total = held.agg(F.sum("wanted").alias("all_wanted"))
        return held.crossJoin(F.broadcast(total)).select(margin, "held", (F.col("wanted") / F.col("all_wanted")).alias("wanted"))

    def rake(self, most: float = UNLIMITED, rounds: int = 200, tolerance: float = 1e-9) -> DataFrame:
        cells = self.cells.withColumn("factor", F.lit(1.0)).withColumn("before", F.lit(1.0))
        for _ in range(rounds):
            cells = cells.withColumn("before", F.least("factor", F.lit(most)))
            for margin in self.targets:
                change = self._held(cells, margin, most).select(margin, (F.col("wanted") / F.col("held")).alias("change"))
                factor = F.least(F.col("factor") * F.coalesce("change", F.lit(0.0)), F.lit(most * SATURATED))
                cells = save_table(cells.join(change, margin, "left").select(*MARGINS, "share", "before", factor.alias("factor")), "mixture-factors")
            moved = F.max(F.abs(F.col("share") * (F.least("factor", F.lit(most)) - F.col("before"))))
            if cells.agg(moved).first()[0] < tolerance:
                break
        return cells.withColumn("factor", F.least("factor", F.lit(most)))

    def highest(self, factor: DataFrame) -> float:
        return factor.agg(F.max("factor")).first()[0]

    def gap(self, factor: DataFrame) -> float:
        total = factor.agg(F.sum(F.col("share") * F.col("factor"))).first()[0]
        gaps = [self._held(factor, m, UNLIMITED).agg(F.max(F.abs(F.col("held") / total - F.col("wanted")))).first()[0] for m in self.given]
        return max(gaps, default=0.0)

    def table(self, factor: DataFrame, scale: float) -> DataFrame:
        return factor.select(*MARGINS, (F.col("factor") * scale).alias("probability"))


def cell_probabilities(cells: LocalCells | StoredCells, sample: float) -> DataFrame:
    """The cells with the probability to keep a document of each.

    The sample is the largest one with the raked shares, if that holds
    ``sample`` of the tokens.  Otherwise cells are limited to what they have;
    the sample only gets smaller as far as given targets need it.
    """
    exact = cells.rake()
    highest = cells.highest(exact)
    while sample * highest > 1:
        factor = cells.rake(most=1 / sample)
        if cells.gap(factor) < 1e-7:
            return cells.table(factor, sample)
        sample *= 0.8
    return cells.table(exact, 1 / highest)


def mixing_probabilities(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    power: float = 0.85,
    seed: int = 11,
    sample: float = 0.5,
    local_cells: int = LOCAL_CELLS,
) -> DataFrame:
    """The documents with a struct column ``mix``: source, lang, topic, tokens, probability, kept.

    ``targets`` maps a margin to target shares; margins without one get their
    own token shares tempered by ``power``.  The sample holds at least about
    ``sample`` of all tokens, unless given targets allow only less; rare cells
    are then kept whole and may stay below their tempered shares.  Tokens are
    words between white space.  Null values form a group of their own; null and blank texts have
    no tokens and share the fate of their cell, or are dropped if it has no
    tokens at all.  The choice is a hash of doc_id (of the text where it is
    null), so repeated rows and reruns agree.  A column ``mix`` is replaced.
    """
    margins = [F.coalesce(F.col(m).cast("string"), F.lit(NONE)) for m in MARGINS[:2]]
    topic = topic_of(F.coalesce("text", F.lit("")))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    held = F.struct(margins[0].alias("source"), margins[1].alias("lang"), topic.alias("topic"), words.alias("tokens"))
    counted = docs.select(held.alias("m")).groupBy(*[F.col(f"m.{m}").alias(m) for m in MARGINS]).agg(F.sum("m.tokens").alias("tokens"))
    counted = save_table(counted, "mixture-cells")
    if not counted.agg(F.sum("tokens")).first()[0]:
        return docs.drop("mix").withColumn("mix", held.withField("probability", F.lit(0.0)).withField("kept", F.lit(False)))
    cells = LocalCells if counted.count() <= local_cells else StoredCells
    keep = cell_probabilities(cells(counted, targets or {}, power), sample)
    keep = keep.select(F.struct(*MARGINS).alias("__cell"), F.col("probability").alias("__probability"))

    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))
    chance = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    placed = docs.drop("mix").withColumn("mix", held)
    cell = F.struct("mix.source", "mix.lang", "mix.topic")
    placed = placed.join(keep, cell == F.col("__cell"), "left")
    probability = F.coalesce("__probability", F.lit(0.0))
    mix = F.col("mix").withField("probability", probability).withField("kept", chance < probability)
    return placed.withColumn("mix", mix).drop("__cell", "__probability")


def sample_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The documents drawn into the mixture, with their own columns."""
    drawn = mixing_probabilities(docs.withColumnRenamed("mix", "__own_mix"), **settings).where("mix.kept").drop("mix")
    return drawn.withColumnRenamed("__own_mix", "mix").select(docs.columns)
