"""Mixing sources to target weights under a token budget.

Sources form a tree (by default domain, language, source). The budget flows from the
root to the leaves in proportion to the weights. A node that cannot use its share, even
when its documents are repeated for the allowed number of epochs, returns the rest to
its siblings; only what the siblings cannot use either reaches the level above. Each
leaf then reads its documents in a seeded order, epoch after epoch, until its budget is
used up.

The order is cut without sorting a leaf: documents are counted in ranges of their
seeded position, and only the range that holds the cut is looked at closely.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.plans.output import write_and_read
from tesserae.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
# Crawled text is capped at a third of the mix; the named languages share it by these weights.
CRAWLED_SOURCES = ("src0",)
WEIGHTS = {"domain": {"crawl": 1.0, "partners": 2.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}
MAX_EPOCHS = 4
SEED = 42
UNKNOWN = "unknown"
# Documents per range of seeded positions.
RANGE_ROWS = 1000


def count_tokens(text: str = "text") -> Column:
    """Words between white space, as the unit of budgets; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def domain_of(source: str = "source") -> Column:
    return F.when(F.col(source).isin(*CRAWLED_SOURCES), F.lit("crawl")).otherwise(F.lit("partners"))


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    named = weights.get(level) or {}
    if not named:
        return F.lit(1.0)
    return F.coalesce(F.create_map(*[F.lit(x) for item in named.items() for x in item])[F.col(level)], F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float | None, max_epochs: int) -> DataFrame:
    """Divide ``budget`` tokens (null: as many as ``leaves`` holds) over the leaves.

    ``leaves`` has one row per leaf with the level columns, ``tokens`` and ``rows``; a
    ``budget`` column is added. Weights are looked up by level and value; values not
    named weigh 1, and weight 0 excludes a branch.
    """
    usable = F.lit(True)
    for level in levels:
        usable = usable & (_weight(level, weights) > 0)
    leaves = leaves.withColumn("__room", F.when(usable, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    total = leaves.agg(F.sum("__room").alias("__room"), F.sum("tokens").alias("__all"))
    granted = total.select(F.least("__room", F.lit(budget).cast("double") if budget is not None
                                   else F.col("__all").cast("double")).alias("__budget"))
    for depth, level in enumerate(levels):
        above, own = list(levels[:depth]), list(levels[:depth + 1])
        nodes = (leaves.groupBy(*own).agg(F.sum("__room").alias("__room"))
                 .withColumn("__weight", F.when(F.col("__room") > 0, _weight(level, weights)).otherwise(0.0)))
        nodes = nodes.join(granted, above) if above else nodes.crossJoin(granted)
        # Siblings in the order in which they run out: the fair level is the highest one reached.
        order = Window.partitionBy(*above).orderBy(
            F.when(F.col("__weight") > 0, F.col("__room") / F.col("__weight")).otherwise(-1.0), level)
        used = F.coalesce(F.sum("__room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("__weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("__level", F.when((F.col("__weight") > 0) & (left > 0), (F.col("__budget") - used) / left))
        fair = F.coalesce(F.max("__level").over(Window.partitionBy(*above)), F.lit(0.0))
        granted = nodes.withColumn("__budget", F.least("__room", F.col("__weight") * fair)).select(*own, "__budget")
    return leaves.join(granted.withColumnRenamed("__budget", "budget"), list(levels)).drop("__room")


def _position(key: str, seed: int, epoch: Column) -> Column:
    """Seeded place of a document in an epoch, from 0 up to (not including) 1."""
    return F.pmod(F.xxhash64(F.lit(seed), epoch, F.col(key)), F.lit(1 << 50)) / float(1 << 50)


def plan_mixture(counted: DataFrame, key: str = "doc_id", levels: Sequence[str] = LEVELS,
                 weights: Mapping[str, Mapping[str, float]] = WEIGHTS, budget: float | None = None,
                 max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """For each leaf: ``full_epochs``, and the seeded position where the last, partial epoch ends.

    ``counted`` has the key, the level columns without nulls, and ``n_tokens``. The
    result has one row per leaf and is written, so that joins know its size.
    """
    levels = list(levels)
    leaves = counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    shares = leaf_budgets(write_and_read(leaves, "mixture_leaves"), levels, weights, budget, max_epochs)
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    shares = write_and_read(shares.withColumn("full_epochs", full).withColumns({
        "__rest": F.col("budget") - F.col("full_epochs") * F.col("tokens"),
        "__ranges": F.ceil(F.col("rows") / float(RANGE_ROWS))}), "mixture_shares")
    placed = (counted.join(shares.select(*levels, "full_epochs", "__rest", "__ranges"), levels)
              .withColumn("__at", _position(key, seed, F.col("full_epochs")))
              .withColumn("__range", F.floor(F.col("__at") * F.col("__ranges"))))
    sums = placed.groupBy(*levels, "__range", "__rest").agg(F.sum("n_tokens").alias("__sum"))
    running = Window.partitionBy(*levels).orderBy("__range")
    cut = (sums.withColumn("__before", F.sum("__sum").over(running) - F.col("__sum"))
           .where((F.col("__before") < F.col("__rest")) & (F.col("__before") + F.col("__sum") >= F.col("__rest")))
           .select(*levels, "__range", "__before"))
    within = Window.partitionBy(*levels).orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (placed.join(cut, [*levels, "__range"])
            .withColumn("__through", F.col("__before") + F.sum("n_tokens").over(within))
            .where(F.col("__through") >= F.col("__rest")).groupBy(*levels).agg(F.min("__at").alias("last_position")))
    return write_and_read(shares.join(ends, levels, "left").select(
        *levels, "tokens", "budget", "full_epochs",
        # No cut although tokens are wanted can only be rounding: the whole epoch is used.
        F.when(F.col("__rest") > 1e-6, F.coalesce("last_position", F.lit(1.0))).otherwise(-1.0).alias("last_position")),
        "mixture_plan")


def take_mixture(df: DataFrame, plan: DataFrame, key: str = "doc_id", levels: Sequence[str] = LEVELS,
                 seed: int = SEED) -> DataFrame:
    """The rows of ``df`` that the plan selects, once for each ``epoch`` (from 0) that reads them."""
    levels = list(levels)
    joined = df.join(plan.select(*levels, "full_epochs", "last_position"), levels)
    last = (_position(key, seed, F.col("full_epochs")) <= F.col("last_position")).cast("int")
    epochs = F.col("full_epochs") + last
    return (joined.withColumn("__epochs", epochs).where(F.col("__epochs") > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__epochs") - 1)))
            .drop("__epochs", "full_epochs", "last_position"))


def with_levels(docs: DataFrame) -> DataFrame:
    """Domain, language and source of each document, null values named ``unknown``."""
    return docs.withColumns({"domain": domain_of(), "lang": F.coalesce("lang", F.lit(UNKNOWN)),
                             "source": F.coalesce("source", F.lit(UNKNOWN))})


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents each epoch of the training mix reads, as many tokens as the corpus holds."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "source", count_tokens().alias("n_tokens"))
    counted = write_and_read(with_levels(docs), "mixture_tokens")
    chosen = take_mixture(counted, plan_mixture(counted))
    return chosen.select("doc_id", *LEVELS, "n_tokens", "epoch")
