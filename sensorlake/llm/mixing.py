"""Draw documents so that the sources of a training mix meet target weights.

Sources form a tree: domains, within them languages, within those sources. A
token budget flows from the root to the leaves by weight. A branch can give at
most what its documents hold, read ``max_epochs`` times; what one lacks is made
up by its siblings, and only what they cannot cover goes to other branches
further up. Each leaf then gives whole epochs of its documents and, from one
more epoch in seeded order, the first documents that fill its budget.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.common import stored, text_or_empty

SEED = 5
MAX_EPOCHS = 4
# Ranges of a leaf's seeded order, each summed and cut by itself.
RANGES = 4096
LEVELS = ("domain", "lang", "source")

# Where the sources of the document table come from, and the mix that is wanted of them.
BOOKS, FORUMS = ("src1", "src2", "src3", "src4"), ("src5", "src6", "src7", "src8", "src9")
MIX = {"web": 5.0, "books": 3.0, "forums": 2.0, "web/en": 4.0, "web/de": 2.0, "books/en": 3.0}


def word_tokens(text: str = "text") -> Column:
    """Words of a text and one for its end: a measure of tokens that needs no vocabulary."""
    return (F.size(F.split(F.trim(text_or_empty(text)), r"\s+")) + 1).cast("bigint")


def source_domain(source: str = "source") -> Column:
    return F.when(F.col(source).isin(*BOOKS), "books").when(F.col(source).isin(*FORUMS), "forums").otherwise("web")


def allocate(leaves: DataFrame, share: float, weights: Mapping[str, float], levels: Sequence[str] = LEVELS) -> DataFrame:
    """Divide a token budget over the leaves of the tree, and return them with ``allotted``.

    ``leaves`` has the columns of ``levels``, without nulls, and ``tokens`` and
    ``capacity``: what a leaf holds and what it can give. The budget is
    ``share`` of all tokens, or the whole capacity if that is less. ``weights``
    are keyed by path, as in ``web/en``; a branch that is not named weighs 1.

    Siblings share by weight. Those that run out give all they have, and the
    rest share the remainder, so the budget is met as long as there is capacity.
    """
    named = F.create_map(*(F.lit(x) for pair in {"": 1.0, **weights}.items() for x in pair))
    total = leaves.agg(F.least(F.sum("tokens") * share, F.sum("capacity"))).first()[0] or 0.0
    above = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.join(above, parent) if parent else nodes.withColumn("budget", F.lit(total))
        nodes = nodes.withColumn("weight", F.coalesce(F.try_element_at(named, F.concat_ws("/", *path)), F.lit(1.0)))
        siblings = Window.partitionBy(*parent)
        first_to_run_out = siblings.orderBy(F.col("capacity") / F.col("weight"), path[-1])
        before = F.coalesce(F.sum("capacity").over(first_to_run_out.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        sharing = F.sum("weight").over(first_to_run_out.rowsBetween(0, Window.unboundedFollowing))
        # Tokens per weight if all siblings before this one give everything. The highest level
        # that does not exhaust its own sibling is the one that all the remaining share.
        nodes = nodes.withColumn("level", (F.col("budget") - before) / sharing)
        lasting = F.when(F.col("level") * F.col("weight") < F.col("capacity"), F.col("level"))
        nodes = nodes.withColumn("common", F.coalesce(F.max(lasting).over(siblings), F.lit(float("inf"))))
        above = nodes.select(*path, F.least("capacity", F.col("common") * F.col("weight")).alias("budget"))
    return leaves.join(above.withColumnRenamed("budget", "allotted"), list(levels))


def draw_mix(docs: DataFrame, share: float = 1.0, weights: Mapping[str, float] = MIX, max_epochs: int = MAX_EPOCHS, levels: Sequence[str] = LEVELS, seed: int = SEED) -> DataFrame:
    """The documents of a training mix, one row for each time that one is read.

    ``docs`` has ``doc_id``, ``tokens`` and the columns of ``levels``, where null
    is a branch named unknown. Returns these with ``epoch``, from 0, and
    ``draw``, whose order is the seeded order of that epoch. Each leaf stays
    below its allotted tokens by less than one document.
    """
    docs = stored(docs.select("doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in levels), "tokens"), "mix")
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).withColumn("capacity", F.col("tokens") * float(max_epochs))
    plan = allocate(leaves, share, weights, levels)
    whole = F.floor(F.col("allotted") / F.col("tokens") + 1e-9)
    plan = plan.select(*levels, whole.alias("whole"), (F.col("allotted") - whole * F.col("tokens") + 1e-3).alias("rest"))

    def draw(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("int"), "doc_id")

    placed = docs.join(plan, list(levels)).withColumn("last_draw", draw(F.col("whole")))
    # A range holds the draws that share their leading bits, so ranges follow each other in order.
    # Dealing rows out by range spreads a leaf that holds much of the corpus over all tasks.
    placed = placed.withColumn("range", F.floor(F.col("last_draw") / (2.0**64 / RANGES))).repartition(*levels, "range")
    ranges = placed.groupBy(*levels, "range").agg(F.sum("tokens").alias("range_tokens"))
    earlier = Window.partitionBy(*levels).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*levels, "range", F.coalesce(F.sum("range_tokens").over(earlier), F.lit(0)).alias("before"))
    upto = F.sum("tokens").over(Window.partitionBy(*levels, "range").orderBy("last_draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    counted = placed.withColumn("upto", upto).join(ranges, [*levels, "range"])
    epochs = F.col("whole") + F.when(F.col("before") + F.col("upto") <= F.col("rest"), 1).otherwise(0)
    drawn = counted.withColumn("epochs", epochs.cast("int")).where("epochs > 0")
    drawn = drawn.select("doc_id", *levels, "tokens", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"))
    return drawn.withColumn("draw", draw(F.col("epoch")))


def with_mix_columns(docs: DataFrame) -> DataFrame:
    """What the mix needs to know of each row of the document table."""
    return docs.select("doc_id", source_domain().alias("domain"), "lang", "source", word_tokens().alias("tokens"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents: as many tokens as they hold, in the wanted proportions."""
    return draw_mix(with_mix_columns(spark.read.parquet(f"{folder}/documents.parquet")))
