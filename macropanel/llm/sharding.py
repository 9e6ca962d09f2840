"""Sharding along a Hilbert curve: rows that are alike in several metadata dimensions share a shard.

Each dimension is cut into cells that hold about as many rows each. A Hilbert curve visits all
cells of the grid, always stepping to a neighbour, so a run of the curve is a compact block in every
dimension. Rows are sorted by their place on it and cut into runs of equal length. A filter on
any of the dimensions then needs few shards: the others' smallest and largest values, which Parquet
keeps, rule them out. Only DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.shared import materialize

PLACE_BITS = 33  # monotonically_increasing_id counts rows in the lower bits, partitions above


def _offsets(parts: DataFrame, size: str) -> DataFrame:
    """Adds ``before``, the running total of ``size`` up to a part, and ``total``; one row per partition."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return F.broadcast(parts.select("part", F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("before"),
                                    F.sum(size).over(everything).alias("total")))


def cell_starts(values: DataFrame, cells: int) -> list[tuple]:
    """Smallest value and number of each cell, in order, of a frame with one column ``value``.

    Equal values share a cell, so a frequent one may fill several; their numbers are then left out.
    Values are counted first and totals run within ranges, so no task sees a column whole. At
    most ``cells`` rows come back.
    """
    counts = materialize(
        values.where("value IS NOT NULL").groupBy("value").count()
        .repartitionByRange("value").withColumn("part", F.spark_partition_id()), "cells")
    running = F.sum("count").over(Window.partitionBy("part").orderBy("value")) - F.col("count")
    ahead = (counts.withColumn("running", running)
             .join(_offsets(counts.groupBy("part").agg(F.sum("count").alias("size")), "size"), "part"))
    cell = F.floor((F.col("before") + F.col("running")) * cells / F.col("total")).cast("int")
    return [tuple(r) for r in ahead.groupBy(cell.alias("cell")).agg(F.min("value").alias("value"))
            .select("value", "cell").orderBy("cell").collect()]


def _cell(value: Column, starts: list[tuple]) -> Column:
    """Cell of a value; 0 for null."""
    if not starts:
        return F.lit(0)
    values, cells = zip(*starts)
    reached = F.size(F.filter(F.array(*[F.lit(v) for v in values]), lambda start: start <= value))
    return F.coalesce(F.get(F.array(*[F.lit(c) for c in cells]), reached - 1), F.lit(0))


def with_curve_index(rows: DataFrame, cells: Sequence[str], bits: int, name: str) -> DataFrame:
    """Add the place on the Hilbert curve through a grid of ``2 ** bits`` cells a side.

    Works from the highest bit down: in each half of a side the curve is turned or mirrored, which
    exchanging or inverting the lower bits undoes. A Gray code of the result is the index, its
    bits taken from the dimensions in turn.
    """
    n = len(cells)
    axes = [f"x{i}" for i in range(n)]

    def straighten(turned: Column, bit: Column) -> Column:
        x = [turned[a] for a in axes]
        lower = bit - 1
        for i in range(n):
            is_set = x[i].bitwiseAND(bit) != 0
            exchanged = x[0].bitwiseXOR(x[i]).bitwiseAND(lower)
            first = x[0].bitwiseXOR(F.when(is_set, lower).otherwise(exchanged))
            if i:
                x[i] = x[i].bitwiseXOR(F.when(is_set, F.lit(0)).otherwise(exchanged))
            x[0] = first
        return F.struct(*[c.alias(a) for c, a in zip(x, axes)])

    high_bits = F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]).cast("array<int>")
    start = F.struct(*[F.col(c).cast("int").alias(a) for c, a in zip(cells, axes)])
    gray, parity = F.col("_turned.x0"), {}
    for i, axis in enumerate(axes):
        gray = gray.bitwiseXOR(F.col(f"_turned.{axis}")) if i else gray
        parity[f"_{axis}"] = gray
    flips = F.aggregate(high_bits, F.lit(0), lambda t, bit: F.when(
        F.col(f"_{axes[-1]}").bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t))
    index = F.lit(0).cast("long")
    for b in range(bits):
        for i, axis in enumerate(axes):
            bit = F.shiftright(F.col(f"_{axis}").bitwiseXOR(F.col("_flips")), b).bitwiseAND(1)
            index = index.bitwiseOR(F.shiftleft(bit.cast("long"), b * n + n - 1 - i))
    return (rows.withColumn("_turned", F.aggregate(high_bits, start, straighten)).withColumns(parity)
            .withColumn("_flips", flips).withColumn(name, index)
            .drop("_turned", "_flips", *[f"_{a}" for a in axes]))


def shard_rows(rows: DataFrame, dimensions: Sequence[str], n_shards: int, key: str = "doc_id",
               bits: int = 5) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0, without gaps) to ``rows``.

    Shards' row counts differ by at most one. ``dimensions`` may hold numbers, text, dates or
    truth values; nulls lie in the first cell. Within a cell rows are ordered by ``key``; repeated
    rows are placed one after the other. An empty table stays empty; with fewer rows than shards
    some shards are. Input columns called ``shard`` or ``slot`` are replaced. All columns are
    moved twice, so leave long texts out and join them by key, or write them with the shards.
    """
    rows = rows.drop("shard", "slot")
    cells = {}
    for i, name in enumerate(dimensions):
        column = F.col(f"`{name}`")
        cells[f"_cell{i}"] = _cell(column, cell_starts(rows.select(column.alias("value")), 1 << bits))
    placed = materialize(with_curve_index(rows.withColumns(cells), list(cells), bits, "_curve")
                         .drop(*cells), "curve")
    # The last column tells repeated rows apart, so that a large group of them can be cut anywhere.
    order = ["_curve", f"`{key}`", "_row"]
    sorted_rows = materialize(
        placed.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("_row", "_curve")
        .withColumn("_place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_place", PLACE_BITS).alias("part")
    offsets = _offsets(sorted_rows.groupBy(part).agg(F.count("*").alias("size")), "size")
    rank = F.col("before") + F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    shard = F.expr(f"_rank * {n_shards} div total")
    first = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    return (sorted_rows.withColumn("part", part).join(offsets, "part").withColumn("_rank", rank)
            .withColumn("shard", shard).withColumn("slot", F.col("_rank") - first)
            .select(*rows.columns, F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=<n>`` of a new table, its rows in order of their slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
