"""Merging delivery batches into the curated survey and series tables.

Each batch is validated like the full load. Its valid rows are appended to the
table's rows and its invalid ones to the quarantine; then one line in the table
of applied batches makes it count. A batch without that line, left by a stopped
run, is not seen by any reader, and the next run applies it again.

The current table is, per natural key, what the newest timestamp carries: a
newer one replaces the stored row, an equal one with other values joins it, an
older one is ignored. As that does not depend on the order of arrival, it is
worked out over many batches at once: every ``fold_every`` batches the current
rows are written as a new base, and reading merges only the batches after it.
So a batch costs what it holds, not what the table holds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.latest import latest_distinct_rows
from macropanel.plans import series, survey
from macropanel.sources.sinks import write_run

APPLIED = "batch bigint, run string, base boolean"


class MergeTarget:
    """A curated table kept current by merging numbered batches.

    Ordinary Parquet tables under ``root``: ``rows`` (valid rows and bases, by
    run), ``quarantine`` (invalid rows, by run) and ``applied`` (batch, run, and
    whether the run is a base that holds all batches up to this one).
    """

    # -- to be provided by each table
    def valid(self, batch: DataFrame) -> DataFrame: ...
    def quarantine(self, batch: DataFrame) -> DataFrame: ...
    key: list[str] = []
    time_col: str = ""

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fold_every = fold_every
        self._runs: list[tuple[int, str, bool]] | None = None

    def _applied(self) -> list[tuple[int, str, bool]]:
        """Applied batches in order: one short line each, read once."""
        if self._runs is None:
            # The folder is made by an empty write, so that a new table reads as empty.
            self.spark.createDataFrame([], APPLIED).write.mode("append").parquet(f"{self.root}/applied")
            lines = self.spark.read.schema(APPLIED).parquet(f"{self.root}/applied").collect()
            self._runs = sorted(tuple(r) for r in lines)
        return self._runs

    def _record(self, batch_no: int, run: str, base: bool) -> None:
        line = self.spark.range(0, 1, 1, 1).select(
            F.lit(batch_no).cast("bigint").alias("batch"), F.lit(run).alias("run"), F.lit(base).alias("base"))
        line.write.mode("append").parquet(f"{self.root}/applied")
        self._runs = sorted([*self._applied(), (batch_no, run, base)])

    def last_batch(self) -> int | None:
        return max((batch for batch, _, _ in self._applied()), default=None)

    def apply(self, batch_no: int, batch: DataFrame) -> bool:
        """Merge one batch; returns False when it (or a later one) was already applied."""
        last = self.last_batch()
        if last is not None and batch_no <= last:
            return False
        write_run(self.quarantine(batch).withColumn("batch", F.lit(batch_no).cast("bigint")),
                  f"{self.root}/quarantine")
        self._record(batch_no, write_run(self.valid(batch), f"{self.root}/rows"), False)
        if len(self._since_base()) > self.fold_every:
            self._record(batch_no, write_run(self.merged(), f"{self.root}/rows"), True)
        return True

    def apply_all(self, batches: Iterable[tuple[int, DataFrame]]) -> None:
        for batch_no, batch in batches:
            self.apply(batch_no, batch)

    def _since_base(self) -> list[str]:
        """Runs that make up the table: the latest base, if any, and the batches after it."""
        runs = self._applied()
        base = max((i for i, (_, _, is_base) in enumerate(runs) if is_base), default=0)
        return [run for _, run, _ in runs[base:]]

    def merged(self) -> DataFrame:
        """Rows carried by the newest timestamp of each key, over all applied batches."""
        runs = self._since_base()
        if not runs:
            raise ValueError(f"no batch was applied to {self.root}")
        rows = self.spark.read.parquet(*[f"{self.root}/rows/run={run}" for run in runs])
        return latest_distinct_rows(rows, self.key, self.time_col)

    def quarantined(self) -> DataFrame:
        """Invalid rows of all batches; those of a batch that had to be repeated count once."""
        rows = self.spark.read.option("basePath", f"{self.root}/quarantine").parquet(f"{self.root}/quarantine")
        last = rows.groupBy("batch").agg(F.max("run").alias("run"))
        return rows.join(last, ["batch", "run"], "left_semi").drop("run")


class SurveyTarget(MergeTarget):
    """The current survey table, merged by natural key on ``ingested_at``."""

    key = survey.NATURAL_KEY
    time_col = "ingested_at"

    def valid(self, batch: DataFrame) -> DataFrame:
        return survey.valid_rows(batch.select(*survey.SURVEY_COLUMNS))

    def quarantine(self, batch: DataFrame) -> DataFrame:
        return survey.quarantined_rows(batch.select(*survey.SURVEY_COLUMNS))

    def current(self) -> DataFrame:
        rows = self.merged()
        return rows.withColumn("horizon", survey.horizon_of(rows)).select(*survey.CURRENT_COLUMNS)


class SeriesTarget(MergeTarget):
    """The current series table, merged by code and period on ``published_at``.

    The rows keep each distinct value carried by the latest vintage, so an
    equal vintage arriving later is averaged over distinct values.
    """

    key = ["code", "period"]
    time_col = "published_at"

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame, fold_every: int = 32):
        super().__init__(spark, root, fold_every)
        self.catalog = catalog

    def valid(self, batch: DataFrame) -> DataFrame:
        return series.valid_points(batch, self.catalog).select(
            "code", "economy", "frequency", "period", "value", "published_at")

    def quarantine(self, batch: DataFrame) -> DataFrame:
        return series.quarantined_points(batch, self.catalog)

    def current(self) -> DataFrame:
        return (
            self.merged()
            .groupBy("code", "economy", "frequency", "period")
            .agg(F.max("published_at").alias("published_at"), F.avg("value").alias("value"))
            .select(*series.CURRENT_COLUMNS)
        )
