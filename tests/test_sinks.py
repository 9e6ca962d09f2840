"""Publishing: runs in one folder, results without rows, batches stopped half way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from data_folder import tables
from macropanel import jobs
from macropanel.sources.sinks import latest_run, write_new_table, write_run
from macropanel.sources.tables import read_table
from macropanel.streaming.upsert import SeriesTarget, SurveyTarget

FOLDER = tables("sf0.001")


def same(a, b):
    columns, got = spark_rows(a)
    _, want = spark_rows(b.select(*columns))
    assert_same_rows(got, want, columns)


def test_partition_text_and_empty_tables_read_back(spark, tmp_path):
    rows = spark.createDataFrame([("00123", 1), ("a b/c", 2)], "part string, v int")
    back = write_new_table(rows, str(tmp_path / "t"), ["part"])
    assert sorted(tuple(r) for r in back.collect()) == [("00123", 1), ("a b/c", 2)]
    empty = write_new_table(rows.where("v > 5"), str(tmp_path / "e"), ["part"])
    assert empty.columns == ["part", "v"] and empty.count() == 0


@pytest.mark.parametrize("job, table", [
    (jobs.load_survey_forecasts, "current"), (jobs.load_series_points, "current"),
    (jobs.load_bond_quotes, "current"), (jobs.load_official_gap, "current"),
    (jobs.neutral_rate_report, "")])
def test_second_run_in_one_folder_gives_the_same_table(spark, tmp_path, job, table):
    first = job(spark, FOLDER, str(tmp_path))
    second = job(spark, FOLDER, str(tmp_path))
    same(second, first)
    same(latest_run(spark, str(tmp_path / table)), first)


def month_batches(df, column):
    year = F.year(column)
    years = sorted(r[0] for r in df.select(year.alias("y")).distinct().collect())
    return [(y, df.where(year == y)) for y in years]


@pytest.mark.parametrize("fold_every", [2, 32])
def test_merged_batches_equal_the_full_load(spark, tmp_path, fold_every):
    raw = read_table(spark, FOLDER, "survey_forecasts")
    batches = month_batches(raw, "ingested_at")
    target = SurveyTarget(spark, str(tmp_path / "s"), fold_every)
    for no, batch in batches[:4]:
        assert target.apply(no, batch)
    assert not target.apply(*batches[1])
    # A stopped run wrote rows of the next batch, but not the line that makes them count.
    write_run(target.valid(batches[4][1]).withColumn("median", F.lit(-1.0)), f"{target.root}/rows")
    again = SurveyTarget(spark, target.root, fold_every)
    assert again.last_batch() == batches[3][0]
    again.apply_all(batches)
    same(again.current(), jobs.load_survey_forecasts(spark, FOLDER))

    points = read_table(spark, FOLDER, "series_points")
    series = SeriesTarget(spark, str(tmp_path / "p"), read_table(spark, FOLDER, "series_catalog"), fold_every)
    series.apply_all(month_batches(points, "published_at"))
    same(series.current(), jobs.load_series_points(spark, FOLDER))


def test_refresh_recomputes_only_economies_with_new_rows(spark, tmp_path):
    raw = read_table(spark, FOLDER, "survey_forecasts")
    late = F.col("ingested_at") >= F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    hot = raw.where(late).groupBy("economy").count().orderBy("economy").first()["economy"]
    root = str(tmp_path)
    jobs.refresh_neutral_table(spark, FOLDER, root, raw.where(~late))
    seen = raw.where(~late | (F.col("economy") == hot))
    write_run(spark.createDataFrame([("survey", 1, hot)], "result string, survey_id bigint, economy string"),
              f"{root}/results")  # left by a run that was stopped
    got = jobs.refresh_neutral_table(spark, FOLDER, root, seen)
    want = jobs.neutral_estimates(
        spark, seen, *(read_table(spark, FOLDER, t) for t in (
            "series_points", "series_catalog", "gap_sheet_cells", "bond_quotes")))
    same(got, want)
    refreshed = spark.read.parquet(f"{root}/refreshed").groupBy("run").agg(F.collect_set("economy").alias("e"))
    assert [hot] in [r["e"] for r in refreshed.collect()]
    same(jobs.refresh_neutral_table(spark, FOLDER, root, seen), want)
