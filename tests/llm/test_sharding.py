"""Shards along a Hilbert curve: the curve itself, equal counts, and how many shards a filter needs."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from macropanel.llm.sharding import shard_rows, with_curve_index, write_shards


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_steps_to_a_neighbour(spark, dims, bits):
    names = [f"c{i}" for i in range(dims)]
    grid = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=dims)), names)
    rows = sorted((r["place"], [r[n] for n in names]) for r in with_curve_index(grid, names, bits, "place").collect())
    assert [place for place, _ in rows] == list(range(1 << bits * dims))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for (_, x), (_, y) in zip(rows, rows[1:]))


def test_shards_are_even_compact_and_repeatable(spark, tmp_path):
    # A third of the rows are copies of one row; the others spread over source and size.
    rows = ([(7, "hot", 5, "mine")] * 1000 + [(i, f"s{i % 20:02}", i * 7919 % 1000, None) for i in range(100, 2100)]
            + [(None, None, None, "x"), (9999, "", -3, "y")])
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, shard string")
    got = shard_rows(docs, ["source", "size"], n_shards=12)
    seen = [tuple(r) for r in got.collect()]
    assert got.columns == ["doc_id", "source", "size", "shard", "slot"]
    assert Counter(r[:3] for r in seen) == Counter(r[:3] for r in rows)
    counts = Counter(r[3] for r in seen)
    assert set(counts) == set(range(12)) and max(counts.values()) - min(counts.values()) <= 1
    assert Counter((r[3], r[4]) for r in seen) == {(s, i): 1 for s, n in counts.items() for i in range(n)}
    again = shard_rows(docs.repartition(5), ["source", "size"], n_shards=12)
    assert Counter(map(tuple, again.collect())) == Counter(seen)

    write_shards(got, str(tmp_path / "shards"))
    spans = (spark.read.parquet(str(tmp_path / "shards")).groupBy("shard")
             .agg(F.min("source"), F.max("source"), F.min("size"), F.max("size")).collect())
    assert sum(s[1] <= "s03" <= s[2] for s in spans) <= 4
    assert sum(s[3] <= 500 <= s[4] for s in spans) <= 6


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, source string")
    got = [tuple(r) for r in shard_rows(docs, ["source"], n_shards=40).collect()]
    assert len({r[2] for r in got}) == 3 and {r[3] for r in got} == {0}
    assert shard_rows(docs.limit(0), ["source"], n_shards=40).count() == 0
