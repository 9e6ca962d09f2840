"""Imports of delivered files: odd cells, broken files, repeated and empty deliveries.

All pages, quote lines and workbooks here, the damaged ones too, are made up for the tests.
"""

import io
import json
import zipfile

from pyspark.sql import functions as F

from macropanel import imports, session
from macropanel.sources import files
from macropanel.sources.sinks import latest_run

RECORD = {"survey_id": 7, "economy": "E1", "indicator": "CPI", "indicator_detail": "café \U0001f600\n",
          "obs_date": "2024-03-05", "target_year": "2025", "calc_base": 0, "mean": 0.1, "median": 1e-7,
          "respondents": 12, "ingested_at": "2024-03-05T10:00:00.123456Z"}


def page(*records, **more):
    return json.dumps({**more, "value": list(records)})


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_survey_pages(spark, tmp_path):
    revised = RECORD | {"median": 2.5, "ingested_at": "2024-03-05T07:00:00.123457-03:00", "unknown": [1]}
    no_year = RECORD | {"target_year": " 2025", "ingested_at": "2030-01-01T00:00:00Z"}
    odd_number = {k: v for k, v in reversed(RECORD.items())} | {"indicator": "FX", "respondents": "many"}
    pages = [page(RECORD, no_year), page(revised, next="p3"), page(), page(odd_number), page(revised),
             '{"value": [{"survey_id": 1', '{"error": "try later"}']
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "a.json").write_text("\n".join(pages[:3]) + "\n")
    (feed / "b.json").write_text("\n".join(pages[3:]) + "\n")
    got = imports.import_survey_feed(spark, str(feed), str(tmp_path / "out"))
    micros = F.unix_micros("ingested_at") % 1_000_000
    assert rows(got, "indicator", "median", "respondents", "horizon", micros) == [
        ("CPI", 2.5, 12, 1, 123457), ("FX", 1e-7, None, 1, 123456)]
    assert {r[0] for r in rows(got, "indicator_detail")} == {RECORD["indicator_detail"]}
    bad = latest_run(spark, str(tmp_path / "out" / "quarantine"))
    assert rows(bad, "reason", "sent.target_year") == [("target_year is not four digits", " 2025")]
    unreadable = latest_run(spark, str(tmp_path / "out" / "unreadable"))
    assert rows(unreadable, "unreadable") == [("page without a list of records",), (pages[5],)]

    # The same pages, each printed over several lines in a file of its own.
    single = tmp_path / "single"
    single.mkdir()
    for i, text in enumerate(pages[:5]):
        (single / f"{i}.json").write_text(json.dumps(json.loads(text), indent=1))
    again = imports.import_survey_feed(spark, str(single), str(tmp_path / "again"), one_page_a_file=True)
    assert rows(again, "indicator", "median") == rows(got, "indicator", "median")


def test_current_forecasts_are_shuffled_into_more_partitions_for_more_rows(spark, tmp_path, monkeypatch):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    (tmp_path / "a.json").write_text(page(*[RECORD | {"survey_id": i} for i in range(50)]))
    write, seen = imports.write_new_table, {}

    def noted(df, table, *more):
        seen[table.rsplit("/", 1)[1]] = spark.conf.get(setting, None)
        return write(df, table, *more)

    monkeypatch.setattr(session, "ROWS_A_PARTITION", 2)
    monkeypatch.setattr(imports, "write_new_table", noted)
    assert imports.import_survey_feed(spark, str(tmp_path / "a.json"), str(tmp_path / "out")).count() == 50
    assert seen["current"] == "25"
    assert spark.conf.get(setting, None) is None


def test_quote_files(spark, tmp_path):
    head = "type;issuer;maturity;day;buy;sell;buy price;sell price;base price"
    first = [head, 'Bond;E1;15/05/2035;02/01/2024;6,15;;;;', '"a;b ""c""\r\nd";" E1 ";15/05/2035;02/01/2024;;;;;1,5',
             ';E1;15/05/2035;02/01/2024;1,0;;;;', 'Bond;E1;31/02/2035;02/01/2024;6,15;;;;', 'Bond;E1;;02/01/2024;;;;;']
    second = [head, first[1], 'Bond;E1;15/05/2035;03/01/2024;6,20;;;;']  # overlaps, and ends its lines otherwise
    folder = tmp_path / "quotes"
    folder.mkdir()
    (folder / "1.csv").write_text("\n".join(first) + "\n", newline="")
    (folder / "2.csv").write_text("\r\n".join(second) + "\r\n", newline="")
    (folder / "3.csv").write_text(head + "\n")
    got = imports.import_quote_files(spark, str(folder), str(tmp_path / "out"))
    assert rows(got, "bond_type", "issuer", F.dayofmonth("base_date"), F.coalesce("buy_rate", F.lit(0.0)),
                F.coalesce("base_price", F.lit(0.0))) == [
        ("", "E1", 2, 1.0, 0.0), ("Bond", "E1", 2, 6.15, 0.0), ("Bond", "E1", 3, 6.2, 0.0),
        ('a;b "c"\r\nd', " E1 ", 2, 0.0, 1.5)]
    bad = latest_run(spark, str(tmp_path / "out" / "quarantine"))
    assert rows(bad, "reason", F.coalesce("maturity_date", F.lit("-"))) == [
        ("bad maturity_date", "-"), ("bad maturity_date", "31/02/2035")]


def workbook(cells: str, sheet: str = "Chart 2.2.4") -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="{sheet}" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Type="sheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def test_gap_workbooks(spark, tmp_path):
    def text(t):
        return f'<c t="inlineStr"><is><t>{t}</t></is></c>'

    cells = (f'<row r="9">{text("Quarter")}{text("Gap")}</row>'
             f'<row>{text("2020Q1")}<c><v>5E-05</v></c></row>'            # row and cells without a position
             f'<row r="11"><c r="A11"><v>43922</v></c><c r="B11" t="str"><v>-1,5</v></c></row>'
             f'<row r="12">{text("2020Q3")}<c t="e"><v>#N/A</v></c></row>'
             f'<row r="13">{text("2020Q3")}{text("n.a.")}</row><row r="14"/>')
    books = {"economy=R%3A1+a/report=202306/one.xlsx": workbook(cells),
             "economy=R%3A1+a/report=202306/again/one.xlsx": workbook(cells),
             "economy=R2/report=202306/two.xlsx": workbook(cells, sheet="Other"),
             "economy=R3/report=202309/three.xlsx": workbook(cells)[:200]}
    for name, content in books.items():
        path = tmp_path / "books" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
    got = imports.import_gap_workbooks(spark, str(tmp_path / "books"), str(tmp_path / "out"))
    assert rows(got, "economy", "report", F.col("date_quarter").cast("string"), "gap", "cells") == [
        ("R:1+a", "202306", "2020-01-01", 5e-05, 1), ("R:1+a", "202306", "2020-04-01", -1.5, 1)]
    assert rows(latest_run(spark, str(tmp_path / "out" / "unparsable")), "workbook", "unparsable_rows") == [
        ("one.xlsx", 2)]
    assert rows(latest_run(spark, str(tmp_path / "out" / "unreadable")), "workbook", "economy") == [
        ("three.xlsx", "R3")]


CATALOG = "code bigint, economy string, name string, frequency string, unit string"


def value_files(tmp_path, **contents):
    for name, lines in contents.items():
        folder = tmp_path / "values" / f"code={name[1:]}"
        folder.mkdir(parents=True)
        (folder / "1.csv").write_text("ref_date,value,published_at\n" + lines)
        (folder / "2.csv").write_text("ref_date,value,published_at\n" + lines)  # delivered twice
    return str(tmp_path / "values")


def test_series_files(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "E1", "GDP", "Q", "index"), (2, "E1", "Rate", "M", "percent"),
                                     (3, "E2", "None", "Q", "index")], CATALOG)
    folder = value_files(
        tmp_path, c1="2020-03-01,100.5,2020-05-01T00:00:00.000001Z\n2020-01-01,101.25,2020-06-01T00:00:00Z\n"
                     "2020-04-01,,2020-06-01T00:00:00Z\n,5,2020-06-01T00:00:00Z\n",
        c2="2020-03-01,Infinity,2020-05-01T00:00:00Z\n2020-04-01,n/a,2020-05-01T00:00:00Z\n", c3="",
        c9="2020-03-01,1,2020-05-01T00:00:00Z\n")
    got = imports.import_series_files(spark, folder, catalog, str(tmp_path / "out"))
    assert rows(got, "code", "name", F.col("period").cast("string"), "value") == [
        (1, "GDP", "2020-01-01", 101.25), (2, "Rate", "2020-03-01", float("inf"))]
    bad = latest_run(spark, str(tmp_path / "out" / "quarantine")).distinct()
    assert rows(bad, "code", "reason", F.coalesce("sent.value", F.lit("-"))) == [
        (1, "missing ref_date", "5"), (1, "missing value", "-"), (2, "missing value", "n/a")]
    assert rows(latest_run(spark, str(tmp_path / "out" / "unknown_codes")), "code") == [(9,)]


def test_only_files_of_requested_codes_are_opened(spark, tmp_path):
    folder = value_files(tmp_path, c1="2020-03-01,1,2020-05-01T00:00:00Z\n",
                         c2="2020-03-01,2,2020-05-01T00:00:00Z\n")
    catalog = spark.createDataFrame([(1, "E1", "GDP", "Q", "index"), (2, "E1", "Rate", "M", "percent")], CATALOG)
    catalog.write.parquet(str(tmp_path / "catalog"))
    wanted = spark.read.parquet(str(tmp_path / "catalog")).where(F.col("name") == "GDP")
    points = files.read_series_files(spark, folder, wanted)
    assert rows(points, "code", "value") == [(1, 1.0), (1, 1.0)]
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.split("PartitionFilters", 1)[1]


def test_empty_deliveries(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "E1", "GDP", "Q", "index")], CATALOG)
    for name in ("pages", "quotes", "books", "values"):
        (tmp_path / name).mkdir()
    got = imports.neutral_rates_from_files(
        spark, str(tmp_path / "pages"), str(tmp_path / "quotes"), str(tmp_path / "books"),
        str(tmp_path / "values"), catalog, str(tmp_path / "out"))
    assert got.count() == 0 and got.columns[0] == "result"
