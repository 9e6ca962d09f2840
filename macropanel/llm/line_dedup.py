"""Line dedup by site-relative frequency: lines that fill a site's pages are boilerplate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.shared import broadcast_if_small, materialize


def boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text",
                      max_ratio: float = 0.08, min_pages: int = 3) -> DataFrame:
    """Lines found on more than ``max_ratio`` of a host's pages: (host, lines), as sorted hashes.

    A line counts once a page, trimmed; blank lines never count. Pages with the same lines count as
    one page, so that copies of a page do not turn its text into boilerplate. The ratio decides
    on hosts of every size; ``min_pages``, the number of pages a line must be on at least, only keeps
    lines that two pages share by chance. A host can have at most 1 / max_ratio such lines per line
    of its average page, so the lists stay short.
    """
    hashes = F.array_distinct(F.transform(F.split(text, "\n"), lambda x: F.xxhash64(F.trim(x))))
    # Copies collapse before the exchange, so a page with many of them adds rows to map tasks only.
    site = materialize(pages.select(F.col(host).alias("host"), hashes.alias("lines")).distinct(), "distinct-pages")
    totals = site.groupBy("host").agg(F.count("*").alias("pages"))
    # Counted by (host, line) before any exchange: a hot host or line adds rows to map tasks only.
    counts = (site.select("host", F.explode("lines").alias("line"))
              .where(F.col("line") != F.xxhash64(F.lit("")))
              .groupBy("host", "line").count().where(F.col("count") >= min_pages))
    totals = materialize(totals, "hosts").withColumnRenamed("host", "_host")
    return (counts.join(broadcast_if_small(totals), F.col("host").eqNullSafe(F.col("_host")))
            .where(F.col("count") > max_ratio * F.col("pages"))
            .groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text",
                     max_ratio: float = 0.08, min_pages: int = 3) -> DataFrame:
    """``pages`` without their host's boilerplate lines; adds lines_dropped.

    Every page stays, also when no line is left (its text is then empty). Null texts stay null,
    pages with a null host form one host. An input column named lines_dropped is replaced.
    """
    flagged = materialize(boilerplate_lines(pages, host, text, max_ratio, min_pages), "boilerplate")
    flagged = flagged.withColumnsRenamed({"host": "_host", "lines": "_flagged"})
    joined = pages.join(broadcast_if_small(flagged, 10_000), F.col(host).eqNullSafe(F.col("_host")), "left")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_flagged", F.xxhash64(F.trim(x))))
    kept = F.when(F.col("_flagged").isNull(), lines).otherwise(kept)
    return (joined.withColumn("_kept", kept)
            .withColumn("lines_dropped", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)))
            .withColumn(text, F.array_join("_kept", "\n"))
            .drop("_host", "_flagged", "_kept"))
