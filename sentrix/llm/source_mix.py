"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot i takes the point
frac(i * golden ratio) and the source whose stretch of the cumulative target
shares holds it, so every source appears evenly at all scales.  Each source is
a stream: its documents in shuffled order, end to end, over and over, cut into
blocks of one slot's size.  The source's r-th slot takes the r-th block.

Shuffled order and running positions come from hash buckets of bounded size,
so a source with a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentrix.llm.storage import stored

#: Words in a slot.
SLOT_WORDS = 64
#: A source takes at most so many times its own words.
MOST_PASSES = 3
#: Documents of a source that share a bucket of the shuffled order, about.
BUCKET_DOCS = 2000

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = Fraction(0x9E3779B97F4A7C15, 2**64)
_LOW_BITS = 20


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def golden_points(i: Column) -> Column:
    """frac(i * golden ratio), from two parts of i so that large i keep their precision."""
    low, high = i.bitwiseAND((1 << _LOW_BITS) - 1), F.shiftright(i, _LOW_BITS)
    step = float(_GOLDEN * 2**_LOW_BITS % 1)
    return (low * float(_GOLDEN) + high * step) % 1.0


def source_targets(sizes: DataFrame, weights: tuple = (1, 2, 3), most: int = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, have the ``weights`` in turn and
    share the sum of all sizes by weight.  A target stops at ``most`` times its
    source's size and the excess goes to the others by weight.  All reach the
    same target per weight or their limit, which is found from running sums
    over the sources in order of limit per weight.
    """
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    filled = F.coalesce(F.sum("limit").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(earlier.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everywhere) - filled) / rest
    # With the first sources at their limit the level of the others rises as long as one more would pass its own.
    levels = limits.withColumn("level", level).withColumn("level", F.max("level").over(everywhere))
    return levels.select("source", "source_size", "docs",
                         F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.lit(0.0)).alias("target"))


def schedule(targets: DataFrame, total_words: int, slot_words: int = SLOT_WORDS, cells: int = 1024) -> DataFrame:
    """(slot, source_no, rank): the source of every slot and its rank among that source's slots.

    ``targets`` has ``source_no`` and ``target``.  Points meet the sources'
    stretches through a grid of ``cells``; ranks are counted in runs of slots
    and offset by the counts of the runs before.
    """
    spark = targets.sparkSession
    slots = -(-total_words // slot_words)
    order = Window.orderBy("source_no")
    up_to = F.sum("target").over(order) / F.sum("target").over(Window.partitionBy())
    last = F.max("source_no").over(Window.partitionBy())
    stretches = (targets.where("target > 0").withColumn("high", up_to).withColumn("last", last)
                 .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
                 .withColumn("high", F.when(F.col("source_no") == F.col("last"), 1.0).otherwise(F.col("high")))
                 .select("source_no", "low", "high", F.explode(F.sequence(
                     F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))).alias("cell")))
    points = (spark.range(slots).select(F.col("id").alias("slot"), golden_points(F.col("id")).alias("point"))
              .withColumn("cell", F.floor(F.col("point") * cells)))
    placed = (points.join(F.broadcast(stretches) if stretches_are_few(targets) else stretches, "cell")
              .where("point >= low and point < high")
              .select("slot", "source_no", F.floor(F.col("slot") / 4096).alias("run")))
    runs = placed.groupBy("source_no", "run").agg(F.count("*").alias("n"))
    runs = runs.select("source_no", "run", (F.sum("n").over(
        Window.partitionBy("source_no").orderBy("run")) - F.col("n")).alias("before"))
    local = F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot")) - 1
    return (placed.withColumn("local", local).join(runs, ["source_no", "run"])
            .select("slot", "source_no", (F.col("before") + F.col("local")).alias("rank")))


def stretches_are_few(targets: DataFrame, most: int = 20_000) -> bool:
    """Whether the table of sources is small enough to send to every task."""
    return targets.limit(most + 1).count() <= most


def mix(docs: DataFrame, slot_words: int = SLOT_WORDS, weights: tuple = (1, 2, 3), most: int = MOST_PASSES,
        seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How much of every document the mix takes.

    One row per input row: ``doc_id``, ``source``, ``size`` (words), the
    source's ``source_size`` and ``target``, ``taken`` (words the mix takes,
    repeats counted), and ``slots``, the numbers of the slots it appears in.
    A document is taken at most ``most`` times.  The result depends only on the
    rows, not on their order.  Null texts have no words; a null source is a
    source of its own; of rows equal in id, source and text either may come
    first in the shuffled order.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.substring(text_col, 1, 64)).alias("shuffle")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")).cast("long")
    targets = stored(source_targets(sizes, weights, most).withColumn("source_no", number), "mix-targets")

    few = stretches_are_few(targets)
    small = F.broadcast(targets) if few else targets
    known = rows.join(small, rows.source.eqNullSafe(targets.source)).drop(targets.source)
    # Position of each document in its source's shuffled order: buckets in order, then documents within.
    buckets = F.ceil(F.col("docs") / BUCKET_DOCS)
    known = known.withColumn("bucket", F.pmod(F.col("shuffle"), buckets))
    before = known.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = before.select("source_no", "bucket", (F.sum("words").over(
        Window.partitionBy("source_no").orderBy("bucket")) - F.col("words")).alias("bucket_start"))
    own = Window.partitionBy("source_no", "bucket").orderBy("shuffle", "doc_id", "size")
    own = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order = (known.withColumn("start", F.sum("size").over(own) - F.col("size"))
             .join(before, ["source_no", "bucket"])
             .withColumn("start", F.col("start") + F.col("bucket_start")))
    order = stored(order.select("doc_id", "source", "source_no", "size", "source_size", "target", "start",
                                F.monotonically_increasing_id().alias("row")), "mix-order")

    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return order.select("doc_id", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"),
                            F.array().cast("array<long>").alias("slots"))
    # Blocks of the repeated stream that each document lies in, no further than its source's target reaches.
    passes = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("pass")
    spans = (order.where("size > 0").select("row", "source_no", "size", "start", "source_size", "target", passes)
             .withColumn("first", F.col("pass") * F.col("source_size") + F.col("start"))
             .where(F.col("first") < F.col("target") + 64 * slot_words))
    blocks = spans.select("row", "source_no", "first", "size", F.explode(F.sequence(
        F.floor(F.col("first") / slot_words), F.floor((F.col("first") + F.col("size") - 1) / slot_words))).alias("rank"))
    overlap = (F.least(F.col("first") + F.col("size"), (F.col("rank") + 1) * slot_words)
               - F.greatest(F.col("first"), F.col("rank") * slot_words))
    taken = (blocks.join(schedule(targets, total, slot_words), ["source_no", "rank"])
             .groupBy("row").agg(F.sum(overlap).alias("taken"), F.collect_set("slot").alias("slots")))
    return (order.join(taken, "row", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                    F.array_sort(F.coalesce("slots", F.array().cast("array<long>"))).alias("slots")))
