"""Mix sources to target weights by repeating or thinning out their documents.

A source's repetition rate is its target divided by its size. Every document is
taken floor(rate) times, and once more with a probability equal to the rest,
drawn from a hash of its id. Several seeds are tried on the sizes alone, and
each source uses the one that comes closest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm import tables

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2.0
SEEDS = 16


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _extra_copy(doc_id: Column, seed: Column, rest: Column) -> Column:
    """1 for documents whose draw in [0, 1) is below ``rest``."""
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / F.lit(float(1 << 53))
    return F.when(draw < rest, 1).otherwise(0)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """source, source_size and target for a table with one row for each source.

    Sources in code point order, null last, get ``weights`` in turn and divide
    ``share`` times the whole size. A target stops at ``max_repeats`` times the
    source's size, and the excess goes to the others by weight. Sources fill up
    in order of size per weight, so one pass in that order finds the level at
    which the rest share: the highest one among sources that stay below their cap. The windows run over sources, not documents.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(ordered) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("__cap") / F.col("__weight"), F.col("source").asc_nulls_last())
    level = (
        sizes.withColumn("__weight", weight)
        .withColumn("__cap", max_repeats * F.col("source_size"))
        .withColumn("__total", share * F.sum("source_size").over(everything))
        .withColumn("__before", F.coalesce(F.sum("__cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("__sharing", F.sum("__weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("__level", (F.col("__total") - F.col("__before")) / F.col("__sharing"))
    )
    open_level = F.max(F.when(F.col("__cap") > F.col("__level") * F.col("__weight"), F.col("__level"))).over(everything)
    target = F.least("__cap", F.coalesce(F.col("__open") * F.col("__weight"), F.col("__cap")))
    return level.withColumn("__open", open_level).select("source", "source_size", target.alias("target"))


def repetition_plan(sized: DataFrame, **settings) -> DataFrame:
    """For each source of ``sized`` (doc_id, source, size): target, whole copies, the rest and its seed."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = tables.stored(
        source_targets(sizes, **settings)
        .withColumn("copies", F.floor(rate))
        .withColumn("rest", rate - F.col("copies"))
        .withColumnRenamed("source", "of_source")
    )
    extra = [
        F.sum(F.col("size") * _extra_copy(F.col("doc_id"), F.lit(seed), F.col("rest"))).alias(f"extra_{seed}")
        for seed in range(SEEDS)
    ]
    tried = sized.join(rates, sized["source"].eqNullSafe(rates["of_source"])).groupBy(*rates.columns).agg(*extra)
    missed = lambda seed: F.abs(F.col("copies") * F.col("source_size") + F.col(f"extra_{seed}") - F.col("target"))
    closest = F.array_min(F.array(*[F.struct(missed(seed).alias("by"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]))
    return tables.stored(tried.select(*rates.columns, closest["seed"].alias("seed")))


def _with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.col("copies") + _extra_copy(F.col("doc_id"), F.col("seed"), F.col("rest"))
    return docs.join(plan, docs["source"].eqNullSafe(plan["of_source"])).withColumn("n_copies", copies)


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, source, text, ...), each as often as it is taken.

    A null source is a source of its own. Documents without words have size 0
    and are taken like the others of their source. Rows with equal ids share a
    draw. Reruns give the same rows. A source of a few long documents can miss
    its target by up to one of them.
    """
    plan = repetition_plan(_sized(docs), **settings)
    own = docs.select("doc_id", "source", F.struct(*docs.columns).alias("__row"))
    taken = _with_copies(own, plan).filter("n_copies > 0")
    return taken.select("__row", F.explode(F.sequence(F.lit(1), F.col("n_copies").cast("int")))).select("__row.*")


def _sized(docs: DataFrame) -> DataFrame:
    return tables.stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words the mix takes from it."""
    sized = _sized(tables.documents(spark, data_dir))
    taken = (F.col("size") * F.col("n_copies")).cast("long").alias("taken")
    return _with_copies(sized, repetition_plan(sized)).select("doc_id", "size", "source_size", "target", taken, "source")
