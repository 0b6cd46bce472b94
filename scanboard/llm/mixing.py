"""Mix sources to target weights by weighted fair queueing.

Every source's documents wait in a fixed shuffled order.  A document's
virtual finish time is the number of words its source has delivered up to
and including it, divided by the source's target weight.  Taking documents
of all sources by ascending finish time, until the budget is spent,
interleaves the sources at their weights.

Running totals over very large groups are taken in two steps: slices of
the order are summed first, then rows within a slice add to the total of
the slices before it, so a source with a third of all documents spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanboard.llm.storage import stored

SLICES = 4096
REPEATS = 2
WEIGHTS = (3, 1, 2)
BUDGET = 1.5
WORD = r"[^\x20\x09-\x0D]+"


def running_total(df: DataFrame, keys: list[str], slice_col: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the running total ``name`` of ``value`` per ``keys``, in the order
    of ``slice_col`` and, within a slice, ``order``."""
    before = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    slices = (df.groupBy(*keys, slice_col).agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    within = Window.partitionBy(*keys, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_within", F.sum(value).over(within)).join(slices, [*keys, slice_col])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within"))


def source_targets(sizes: DataFrame, budget: float, repeats: int) -> DataFrame:
    """Share ``budget`` times all words among the sources by weight.

    A source gets at most ``repeats`` times its own words; what it can't
    use goes to the others by weight, until none is above.  ``sizes`` has
    ``source_key``, ``source_size`` and ``weight``; adds ``target``.

    Sources fill up in ascending order of limit / weight: the level at
    which the budget is spent follows from the limits of those that are
    full and the weights of the others.
    """
    limit = F.col("source_size") * F.lit(repeats)
    rank = Window.orderBy("_ratio", "source_key")
    full = rank.rowsBetween(Window.unboundedPreceding, -1)
    rest = rank.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(budget) - F.coalesce(F.sum(limit).over(full), F.lit(0)))
             / F.sum("weight").over(rest))
    leveled = sizes.withColumn("_ratio", limit / F.col("weight")).withColumn("_level", level)
    # The first source that isn't full sets the level for it and all after it;
    # levels computed further on are lower, as they count it as full.
    final = F.max(F.when(F.col("_level") < F.col("_ratio"), F.col("_level"))).over(everything)
    return (leveled.withColumn("_final", final)
            .withColumn("target", F.coalesce(F.least(limit, F.col("_final") * F.col("weight")), limit).cast("double"))
            .drop("_ratio", "_level", "_final"))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Weigh sources by their position in code point order, null last."""
    position = F.row_number().over(Window.orderBy("source_key")) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]),
                                                   (position % len(weights) + 1).cast("int")).cast("double"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget: float = BUDGET, repeats: int = REPEATS,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``.  ``weights`` has a positive
    ``weight`` per ``source`` (a source without one takes no part); by
    default sources weigh 3, 1, 2, repeating, in code point order, null
    last.  ``budget`` is the length of the mix as a multiple of all words.

    Returns one row per ``doc_id`` and ``source``: ``size`` (words),
    ``source_size``, ``target`` (its source's words in the mix), ``copies``
    (0 to ``repeats``) and ``taken`` (``copies * size``).  A null text has
    no words; documents without words are taken once if their turn comes.
    Rows that share ``doc_id`` and source count as one document.  The
    order depends on ``seed`` and ``doc_id`` only, so reruns agree.  An
    empty table gives an empty result.
    """
    # A struct sorts a missing source after every name.
    key = F.struct(F.col("source").isNull().alias("missing"), F.col("source").alias("name"))
    sized = stored(docs.select("doc_id", key.alias("source_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size"))
                   .groupBy("doc_id", "source_key").agg(F.sum("size").alias("size"))
                   .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")), "sizes")
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sizes = cyclic_weights(sizes)
    else:
        named = weights.select(key.alias("source_key"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(named, "source_key")
    targets = source_targets(sizes, budget, repeats)

    slice_of = F.shiftright("turn", 64 - SLICES.bit_length() + 1)
    ordered = running_total(sized.withColumn("slice", slice_of), ["source_key"], "slice",
                            [F.col("turn"), F.col("doc_id")], "size", "delivered")
    # Every pass over a source adds its size; a document's middle stands for
    # it, so that rounding to whole documents is even.
    queue = (ordered.join(targets, "source_key")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .withColumn("finish", F.coalesce(F.try_divide(
                F.col("delivered") - F.col("size") / 2 + F.col("pass") * F.col("source_size"), F.col("target")), F.lit(0.0))))
    # The budget is spent at a finish time of about 1, so later slices grow wider.  Sources without words
    # add nothing to the total; their rows may stand in any order before all others.
    late = 1 + F.log2(F.greatest(F.col("finish"), F.lit(1.0)))
    queue = queue.withColumn("finish_slice", F.when(F.col("source_size") == 0, -1 - F.pmod("turn", F.lit(SLICES))).otherwise(
        F.floor(F.when(F.col("finish") < 1, F.col("finish")).otherwise(late) * SLICES)))
    mixed = running_total(queue, [], "finish_slice", [F.col("finish"), F.col("source_key"), F.col("doc_id"), F.col("pass")],
                          "size", "spent")
    all_words = sized.agg(F.sum("size")).first()[0] or 0
    taken = (F.col("spent") - F.col("size") / 2 <= budget * all_words).cast("long")
    return (mixed.groupBy("doc_id", "source_key")
            .agg(F.first("size").alias("size"), F.first("source_size").alias("source_size"),
                 F.first("target").alias("target"), F.sum(taken).alias("copies"))
            .select("doc_id", F.col("source_key.name").alias("source"), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their columns, each as often as it is taken."""
    copies = mix_sources(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    same = docs["doc_id"].eqNullSafe(copies["_id"]) & docs["source"].eqNullSafe(copies["_source"])
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    repeated = docs.join(copies, same).select(row, F.explode(F.sequence(F.lit(1), copies["copies"].cast("int"))))
    return repeated.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the default mix takes of every document of the ``documents`` table."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
