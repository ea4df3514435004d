"""Mix sources to target weights by capped water-filling.

Every source gets a share of a word budget in proportion to its weight, but at
most ``max_repeats`` times its own size.  What a capped source cannot use is
shared among the others by weight until none is above its cap.  A source whose
target is r times its size is taken floor(r) times whole, and once more for the
documents whose seeded hash lies below a cut that matches the fraction left.

Only one row per source, and per source and hash bucket, is ever gathered; the
documents themselves stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.llm.text import read_table, word_count
from seqforge.session import staged

_BUCKET_BITS = 12


def _draw(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """One row per source of ``sizes(source, size)``: ``source, source_size, target``.

    ``weights`` repeat over the sources in code-point order, null last.  The
    targets add up to ``budget`` times all sizes unless the caps forbid it.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", pick)
               .withColumn("cap", F.col("source_size") * float(max_repeats)))
    # Fill the sources in the order in which a rising level reaches their caps.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    capped_before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = (sources.withColumn("total", F.sum("source_size").over(everything) * float(budget))
              .withColumn("position", F.row_number().over(filling))
              .withColumn("level", (F.col("total") - capped_before) / weight_left))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("position", "level"))
    return (levels.withColumn("settled", F.min(open_level).over(everything)["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("settled") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_plan(sizes: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """How to take each source of ``sizes(doc_id, source, size)``:
    ``source, source_size, target, whole, cut``.

    A document is taken ``whole`` times, and once more if its draw is at most ``cut``.
    """
    targets = source_targets(sizes.select("source", "size"), **shares)
    plan = (targets.withColumn("whole", F.when(F.col("source_size") > 0,
                                               F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    drawn = (sizes.select("source", "size", _draw(F.col("doc_id"), seed).alias("draw"))
             .withColumn("bucket", F.shiftright("draw", 64 - _BUCKET_BITS)))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (drawn.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
               .withColumn("before", F.coalesce(F.sum("held").over(running), F.lit(0))))
    # The one bucket of each source in which the fraction ends.
    edge = (buckets.alias("b").join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
            .where("rest > 0 AND before < rest AND before + held >= rest")
            .select("b.source", "bucket", (F.col("rest") - F.col("before")).alias("missing")))
    inside = (drawn.alias("d").join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source"))
                                    & (F.col("d.bucket") == F.col("e.bucket")))
              .select("e.source", "e.bucket", "draw", "size", "missing"))
    earlier = Window.partitionBy("source", "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    # Where no document of the edge bucket fits, the cut lies just before it; nothing lies before the lowest.
    before_bucket = F.when(F.col("bucket") > -(1 << (_BUCKET_BITS - 1)), F.shiftleft("bucket", 64 - _BUCKET_BITS) - 1)
    cuts = (inside.withColumn("fits", reached <= F.col("missing"))
            .groupBy("source", "bucket").agg(F.max(F.when(F.col("fits"), F.col("draw"))).alias("last"))
            .select(F.col("source").alias("cut_source"),
                    F.coalesce("last", before_bucket).alias("cut")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("source", "source_size", "target", "whole", "cut"))


def copies(doc_id: Column, plan_whole: Column, plan_cut: Column, seed: int = 7) -> Column:
    """How often the mix takes a document."""
    return (plan_whole + F.when(_draw(doc_id, seed) <= plan_cut, 1).otherwise(0)).cast("int")


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mix_documents(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it.

    Null texts have size 0, a null source is a source of its own, and repeated
    rows are taken alike.  Columns of ``docs`` keep their names and order.
    """
    # Written first, the plan has a known size of one row a source, and Spark sends it to the documents.
    plan = staged(mix_plan(staged(document_sizes(docs), "mix-sizes"), seed, **shares), "mix-plan")
    plan = plan.select(F.struct("source", "whole", "cut").alias("_mix_plan"))
    taken = copies(docs["doc_id"], F.col("_mix_plan.whole"), F.col("_mix_plan.cut"), seed)
    return (docs.join(plan, docs["source"].eqNullSafe(F.col("_mix_plan.source")))
            .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), taken)))
            .drop("_mix_plan", "_mix_copy"))


def mixture_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, beside its source's target."""
    sizes = staged(document_sizes(read_table(spark, base_dir, "documents")), "mix-sizes")
    plan = staged(mix_plan(sizes), "mix-plan").withColumnRenamed("source", "plan_source")
    taken = copies(F.col("doc_id"), F.col("whole"), F.col("cut")) * F.col("size")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source"))
