"""Mix sources to target weights by repeating and leaving out documents.

Each source gets a target size. Its documents are repeated by target over size: every document
as often as the whole part of that rate says, and once more with a probability equal to the rest,
drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.tables import written
from obslake.operators.joins import bounded_broadcast

# Draws tried for each source; the one that comes nearest to its target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size): ``share`` of all sizes, dealt by weight.

    Sources in code point order, null last, take the weights in turn, again and again. No target
    is above ``most`` times its source's size; what a source can't take goes to the others by
    weight. So targets are min(cap, level * weight), and the level is the highest that results
    from filling the sources up in order of cap per weight. One row per source, so one task
    suffices.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.lit(share) * F.sum("source_size").over(everything) - filled) / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", level).withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _extra(seed: Column, rate: Column) -> Column:
    """1 with the probability of the rate's fraction, by a hash of doc_id and seed."""
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (draw < rate - F.floor(rate)).cast("int")


def plan_mix(docs: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target, rate, seed) for ``docs`` (doc_id, source, size)."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = written(source_targets(sizes, weights, share, most).withColumn("rate", rate), "mix-rates")
    drawn = with_plan(docs, rates).groupBy("source").agg(
        *[F.sum(F.col("size") * _extra(F.lit(s), F.col("rate"))).alias(f"extra{s}") for s in range(SEEDS)]
    )
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    choices = F.array(*[F.struct(F.abs(F.col(f"extra{s}") - wanted).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    best = drawn.withColumnRenamed("source", "of").join(rates, F.col("of").eqNullSafe(F.col("source"))).withColumn("seed", F.array_min(choices)["seed"])
    return written(best.select("source", "source_size", "target", "rate", "seed"), "mix-plan")


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with the plan of each one's source."""
    plan = bounded_broadcast(plan.withColumnRenamed("source", "plan_source"))
    return docs.join(plan, docs["source"].eqNullSafe(plan["plan_source"])).drop("plan_source")


def copies() -> Column:
    """How often a document occurs in the mix, from its source's rate and seed."""
    return (F.floor("rate") + _extra(F.col("seed"), F.col("rate"))).cast("int")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; size is the number of words. A null
    source is a source of its own. Texts without words have size 0 and change no total. The same
    input gives the same mix; rows that share a doc_id get the same number of copies.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = plan_mix(sized, weights, share, most)
    return with_plan(sized, plan).select("doc_id", "source", "size", "source_size", "target", copies().alias("copies"))


def repeat_documents(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as it is taken."""
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = plan_mix(sized, weights, share, most).select("source", "rate", "seed")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source")
    taken = with_plan(rows, plan).select("row", copies().alias("copies")).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
