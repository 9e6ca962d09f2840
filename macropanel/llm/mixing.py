"""Mixing sources to target weights: how often each document enters a training mix.

Sizes are summed per source, targets follow from the weights, and each document is taken
``floor(rate)`` times plus one more time with probability equal to the fraction, decided by a
hash of its id, so that reruns agree. Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.shared import WORD, broadcast_if_small, materialize


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Target size of every source: (source, source_size, target, rate).

    ``sizes`` has ``source`` and ``size``. Sources in order of code point, null last, take the
    weights in turn. Together they get ``share`` times the total size; a target never exceeds
    ``max_repeats`` times its source's size, and the excess goes to the others by weight until
    none is above. A source of size 0 gets target 0.
    """
    order = F.col("source").asc_nulls_last()
    # Ranges of sources are numbered apart, so no task holds them all.
    ranged = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .repartitionByRange(order).withColumn("part", F.spark_partition_id()), "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.col("offset") + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    table = ranged.join(F.broadcast(parts), "part").select(
        "source", "source_size", F.get(turn, (place % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("cap"))

    total = ranged.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("cap") <= level * F.col("weight")
        held, free, count = table.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)),
                                      F.sum(F.when(~full, F.col("weight")).otherwise(0.0)),
                                      F.count(F.when(full, 1))).first()
        if count == capped or not free:
            break
        level, capped = max(0.0, share * total - held) / free, count
    target = F.when(full, F.col("cap")).otherwise(level * F.col("weight"))
    rate = F.when(full, F.lit(float(max_repeats))).otherwise(target / F.col("source_size"))
    return table.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def mix_sources(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = (5, 2, 1),
                share: float = 1.5, max_repeats: float = 2.0, seed: int = 42) -> DataFrame:
    """Add size, source_size, target and copies (times the mix takes the document) to ``docs``.

    ``docs`` has ``doc_id`` and ``source``, and ``text`` unless ``size`` is given; null sizes
    count as 0. Every row stays, also with 0 copies. Repeated rows draw alike. Input columns
    with the names of the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies", "_rate")
    docs = docs.withColumn("size", word_count("text") if size is None else F.coalesce(size, F.lit(0)))
    targets = materialize(source_targets(docs.select("source", "size"), weights, share, max_repeats),
                          "targets").withColumnsRenamed({"source": "_source", "rate": "_rate"})
    joined = docs.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("_source")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    whole = F.floor("_rate")
    copies = whole + F.when(draw < F.col("_rate") - whole, 1).otherwise(0)
    return joined.withColumn("copies", copies.cast("int")).drop("_source", "_rate")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("_copy")
