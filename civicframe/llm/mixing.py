"""Mix a corpus from its sources in chosen proportions, without sorting it.

Every document draws a fixed number from a hash.  Sizes are summed by source
and leading bits of the draw; the running sum crosses a source's budget in one
bucket, and only that bucket is looked at again by its next bits.  What remains
is one limit per source, so choosing documents is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.session import saved
from civicframe.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3

_DRAW_BITS = 60
_STEP_BITS = 12


def word_count(text: str) -> Column:
    """Number of words (runs of characters other than ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def document_draw(id_col: str, text_col: str) -> Column:
    """A repeatable number in [0, 2**60) per document; rows equal in id and text draw the same."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - _DRAW_BITS)


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights repeating ``cycle`` over the distinct ``source`` values by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*[F.lit(w) for w in cycle]), (place % len(cycle) + 1).cast("int"))
        .alias("weight"))


def share_budget(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the total size shared by weight, none above ``max_repeats`` times its source's size.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    What a full source can't take goes to the others by weight.  With sources
    in the order in which they fill up, the common level per unit of weight is
    the largest value of (size left) / (weight left).
    """
    fills = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    earlier = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    rows = rows.withColumn("level", left / weight_left)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return rows.withColumn("target", target).drop("cap", "level")


def plan_mix(sized: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``copies`` of every document, and the draw ``below``
    which a document is taken once more.

    ``sized`` has ``source``, ``size`` and ``draw`` per document; ``weights`` has a
    positive ``weight`` per source.  Sources without a weight take nothing.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")))
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = saved(share_budget(weighted.select("source", "source_size", "weight"), max_repeats)
                 .withColumn("copies", copies)
                 .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "mix-plan")

    open_ = plan.select("source", "rest", F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("taken"))
    limits = None
    for low_bits in range(_DRAW_BITS - _STEP_BITS, -1, -_STEP_BITS):
        state = open_.withColumnRenamed("source", "__s")
        inside = (F.col("source").eqNullSafe(F.col("__s"))
                  & (F.shiftright("draw", low_bits + _STEP_BITS) == F.col("prefix")))
        buckets = (sized.filter("size > 0").join(state, inside)
                   .groupBy("source", "rest", "taken", F.shiftright("draw", low_bits).alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.min("draw").alias("draw"), F.max("draw").alias("last")))
        until = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        edge = saved(buckets.withColumn("taken", F.col("taken") + until - F.col("size"))
                     .filter((F.col("taken") < F.col("rest")) & (F.col("taken") + F.col("size") >= F.col("rest"))),
                     "mix-edge")
        # A bucket with one draw can't be split: take it if that comes nearer to the budget.
        whole = F.col("taken") + F.col("size") / 2 <= F.col("rest")
        done = edge.filter("draw = last").select("source", (F.col("draw") + whole.cast("long")).alias("below"))
        limits = done if limits is None else limits.unionByName(done)
        open_ = edge.filter("draw < last").select("source", "rest", F.col("bucket").alias("prefix"), "taken")
        if open_.isEmpty():
            break
    limits = limits.withColumnRenamed("source", "__s")
    return saved(plan.join(limits, F.col("source").eqNullSafe(F.col("__s")), "left")
                 .select("source", "source_size", "target", "copies",
                         F.coalesce("below", F.lit(0)).alias("below")), "mix-plan")


def apply_mix(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (times a document is taken) to rows with ``source`` and ``draw``."""
    per_source = plan.select(F.col("source").alias("__s"), "source_size", "target", F.col("copies").alias("__c"),
                             F.col("below").alias("__b"))
    return (rows.join(per_source, F.col("source").eqNullSafe(F.col("__s")), "left")
            .withColumn("copies", F.coalesce(F.col("__c") + (F.col("draw") < F.col("__b")).cast("long"), F.lit(0)))
            .drop("__s", "__c", "__b"))


def size_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                   text_col: str = "text") -> DataFrame:
    """Narrow table of ``id_col``, ``source``, ``size`` in words and ``draw``, written once for all passes."""
    return saved(docs.select(F.col(id_col), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                             document_draw(id_col, text_col).alias("draw")), "sizes")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                  text_col: str = "text", weights: DataFrame | None = None) -> DataFrame:
    """The mixed corpus: ``docs`` with each document repeated as often as the mix takes it.

    Without ``weights`` the sources weigh 1, 2, 3, repeating.  Documents without
    words carry nothing to weigh and follow their source's copies and draw; an
    empty table gives an empty mix.
    """
    sized = size_documents(docs, id_col, source_col, text_col)
    plan = plan_mix(sized, cycled_weights(sized) if weights is None else weights)
    keys = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("source"),
                       document_draw(id_col, text_col).alias("draw"))
    return (apply_mix(keys, plan).filter("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    sized = size_documents(read_table(spark, tables_dir, "documents"))
    mixed = apply_mix(sized, plan_mix(sized, cycled_weights(sized)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
