"""Table scans: the code filter reaches the files."""

from pyspark.sql import functions as F

from data_folder import tables
from macropanel.sources.tables import read_table


def test_series_scan_pushes_code_filter(spark):
    df = read_table(spark, tables("sf0.001"), "series_points").where(F.col("code").isin(20000, 20010))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "In(code, [20000,20010])" in plan.split("PushedFilters", 1)[1]
    assert set(r.code for r in df.select("code").distinct().collect()) <= {20000, 20010}
