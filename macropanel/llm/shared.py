"""Helpers shared by the corpus operators: materialised tables, whole-group maps, size-checked joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.session import new_run_folder

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows up to which a side of a join may be broadcast.
BROADCAST_ROWS = 100_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage: the rows survive the loss of an executor, and joins see the real size.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``rows`` rows; otherwise Spark picks the join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def map_whole_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Apply ``fn`` to frames that each hold many complete groups of ``keys``, sorted by key.

    One Python call serves thousands of small groups. A group cut by a batch boundary is
    carried over, so the caller bounds the size of a group. Keys hold no nulls.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
            start = len(batch) - int(last.sum())
            if start == 0 and held and (held[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
                held.append(batch)
                continue
            yield fn(pd.concat([*held, batch.iloc[:start]], ignore_index=True))
            held = [batch.iloc[start:]]
        if held:
            yield fn(pd.concat(held, ignore_index=True))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)
