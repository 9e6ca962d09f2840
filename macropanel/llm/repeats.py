"""Removal of long repeated strings, found with suffix arrays.

A repeated string can start anywhere, so texts are first cut where the content says so: each
window of ``length`` bytes belongs to its smallest hashed gram, which equal windows share. The
windows of one gram form a span; spans whose common text occurs once in all texts are done. The
others meet in groups, where a suffix array of their texts and the common prefixes of neighbours
tell exactly which windows recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.shared import map_whole_groups, materialize
from macropanel.llm.suffixes import repeated_starts

#: Bytes of a gram, and window starts on either side of it that share a span.
GRAM, REACH = 16, 200

#: Different spans of a group that one suffix array holds; larger groups are split to single windows.
GROUP_SPANS = 4096

_PART = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Digests:
    """Digests of any stretch of a text, from sums over its prefixes."""

    _power = np.cumprod(np.r_[np.uint64(1), np.full(2 * _PART, _BASE)], dtype=np.uint64)
    _undo = np.cumprod(np.r_[np.uint64(1), np.full(2 * _PART, _INVERSE)], dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        self.sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * self._power[:len(data)], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self._undo[start] + (end - start).astype(np.uint64)
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ value >> np.uint64(32)


def spans_of(data: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Spans of texts that stand at data[first:last]: text, start, windows, core and full digest.

    The core is what all windows of a gram's near or far side have in common; full covers the span.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    gram = (eight[:-8] * np.uint64(0xFF51AFD7ED558CCD)) ^ (eight[8:] * np.uint64(0xC4CEB9FE1A85EC53))
    gram ^= gram >> np.uint64(31)
    gram *= _BASE
    low = (gram & ~np.uint64(2 * _PART - 1)) | np.arange(len(gram), dtype=np.uint64)
    width, have = length - GRAM + 1, 1
    while 2 * have <= width:
        low, have = np.minimum(low[:-have], low[have:]), 2 * have
    low = np.minimum(low[:len(low) - (width - have)], low[width - have:])  # smallest gram of each window
    change = np.flatnonzero(low[1:] != low[:-1]) + 1
    cut = np.unique(np.concatenate([change, first, last - length + 1]))
    cut = cut[cut < len(low)]
    text = np.searchsorted(first, cut, side="right") - 1
    start, end = cut, np.r_[cut[1:], len(low)]
    inside = start <= last[text] - length
    text, start, end = text[inside], start[inside], end[inside]
    anchor = (low[start] & np.uint64(2 * _PART - 1)).astype(np.int64)
    border = anchor - REACH + 1
    digest, found = Digests(raw), []
    for s, e, core_start, core_end in ((start, np.minimum(end, border), anchor - REACH, anchor + GRAM),
                                       (np.maximum(start, border), end, anchor, anchor - REACH + 1 + length)):
        k = s < e
        s, e = s[k], e[k]
        found.append((text[k], s - first[text[k]], e - s, digest.of(core_start[k], core_end[k]),
                      digest.of(s, e - 1 + length)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in parts of about a megabyte: their numbers, offsets and bytes. Long ones overlap by a window."""
    rows, offsets, held, size = [], [], [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), _PART):
            piece = text[offset:offset + _PART + length - 1]
            if len(piece) < length:
                continue
            if size + len(piece) > _PART + length and held:
                yield rows, offsets, held
                rows, offsets, held, size = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            held.append(piece)
            size += len(piece)
    if held:
        yield rows, offsets, held


def text_spans(texts: DataFrame, length: int) -> DataFrame:
    """(core, full, key, start, windows) of every span of ``texts`` (key, data)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for rows, offsets, held in _parts(batch["data"].tolist(), length):
                size = np.array([len(t) for t in held])
                last = np.cumsum(size)
                text, start, windows, core, full = spans_of(b"".join(held) + b"\0" * 8, last - size, last, length)
                yield pd.DataFrame({"core": core.view(np.int64), "full": full.view(np.int64),
                                    "key": keys[np.array(rows)[text]],
                                    "start": (start + np.array(offsets)[text]), "windows": windows.astype(np.int32)})

    return texts.select("key", "data").mapInPandas(run, "core long, full long, key long, start long, windows int")


def _span_texts(length: int):
    """Cut the listed spans out of each text; a text that comes again is skipped."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for key, data, spans in zip(batch["key"], batch["data"], batch["spans"]):
                if key not in seen:
                    seen.add(key)
                    found += [(s["core"], s["full"], s["copies"], s["windows"],
                               data[s["start"]:s["start"] + s["windows"] - 1 + length]) for s in spans]
            yield pd.DataFrame(found, columns=["core", "full", "copies", "windows", "piece"])
    return run


def _recurring(length: int):
    """Runs of windows that recur, for frames of whole groups of spans."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["core", "full"])
        found = []
        ends = frame["windows"].cumsum().to_numpy()
        group = frame["core"].rank(method="dense").to_numpy(np.int64)
        start = 0
        while start < len(frame):  # about half a million windows at a time, whole groups only
            end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 500_000)) + 1
            end = int(np.searchsorted(group, group[min(end, len(group)) - 1], side="right"))
            part = frame.iloc[start:end]
            windows = part["windows"].to_numpy(np.int64)
            flags = repeated_starts(part["piece"].tolist(), group[start:end], windows, length)
            flags |= np.repeat(part["copies"].to_numpy() > 1, windows)
            place = np.arange(len(flags)) - np.repeat(np.cumsum(windows) - windows, windows)
            piece = np.repeat(np.arange(len(part)), windows)
            opens = np.flatnonzero(flags & ((place == 0) | ~np.r_[False, flags[:-1]]))
            last = place == np.repeat(windows, windows) - 1
            closes = np.flatnonzero(flags & (last | ~np.r_[flags[1:], False]))
            found.append(pd.DataFrame({"core": part["core"].to_numpy()[piece[opens]],
                                       "full": part["full"].to_numpy()[piece[opens]],
                                       "low": place[opens], "high": place[closes]}))
            start = end
        return pd.concat(found) if found else pd.DataFrame({"core": [], "full": [], "low": [], "high": []})
    return run


def _merged_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Overlapping or touching byte ranges of each text joined to maximal ones."""
    for batch in batches:
        merged = []
        for ranges in batch["ranges"]:
            joined: list[list[int]] = []
            for low, high in sorted((r["low"], r["high"]) for r in ranges):
                if joined and low <= joined[-1][1]:
                    joined[-1][1] = max(high, joined[-1][1])
                else:
                    joined.append([low, high])
            merged.append([{"low": x, "high": y} for x, y in joined])
        yield pd.DataFrame({"key": batch["key"], "removed": merged})


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text",
                   group_spans: int = GROUP_SPANS) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) without any byte of a string that occurs elsewhere.

    Every string of ``length`` bytes (48 at least over REACH) that also starts at another place, in
    the same text or another, is removed wherever it stands; all are judged on the given texts.
    removed lists the maximal ranges of removed bytes (low, high), kept holds the other bytes. Null
    texts count as empty; each row gets one result.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))
    texts = docs.select("doc_id", data.alias("data")).withColumn("key", F.xxhash64("data"))
    spans = materialize(text_spans(texts.where(F.length("data") >= length), length), "spans")
    recurring = materialize(spans.groupBy("core").count().where("count > 1").select("core"), "cores")
    # Written before it is counted, so that a hot core can be split over join tasks.
    live = materialize(spans.join(recurring, "core", "left_semi"), "recurring")
    live = materialize(live.groupBy("core", "full", "key", "start")
                       .agg(F.count("*").alias("copies"), F.first("windows").alias("windows")), "recurring-spans")
    classes = live.groupBy("core", "full").agg(F.sum("copies").alias("copies"), F.first("windows").alias("windows"),
                                               F.min(F.struct("key", "start")).alias("at"))
    of_text = materialize(classes.groupBy("at.key").agg(F.collect_list(
        F.struct("core", "full", "copies", "windows", "at.start")).alias("spans")), "span-texts")
    crowded = materialize(classes.groupBy("core").count().where(F.col("count") > group_spans).select("core"), "crowded")

    # From here on one plan: both joins read the same exchange of the texts.
    pieces = (texts.join(of_text, "key").select("doc_id", "key", "data", "spans").drop("doc_id")
              .mapInPandas(_span_texts(length), "core long, full long, copies long, windows int, piece binary"))
    runs = "core long, full long, low long, high long"
    if crowded.isEmpty():
        found = map_whole_groups(pieces, ["core"], _recurring(length), runs)
    else:
        pieces = materialize(pieces, "pieces")
        found = map_whole_groups(pieces.join(crowded, "core", "left_anti"), ["core"], _recurring(length), runs)
        single = (pieces.join(crowded, "core", "left_semi").dropDuplicates(["core", "full"])
                  .withColumn("low", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
                  .select("core", "full", F.col("low").cast("long"), "copies",
                          F.md5(F.substring("piece", F.col("low") + 1, F.lit(length))).alias("window")))
        single = materialize(single, "windows")
        again = materialize(single.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window"), "again")
        found = found.union(single.join(again, "window", "left_semi").select("core", "full", "low", F.col("low").alias("high")))
    ranges = (live.join(found, ["core", "full"])
              .select("key", F.struct((F.col("start") + F.col("low")).alias("low"),
                                      (F.col("start") + F.col("high") + length).alias("high")).alias("range"))
              .groupBy("key").agg(F.collect_list("range").alias("ranges"))
              .mapInPandas(_merged_ranges, "key long, removed array<struct<low: long, high: long>>"))
    none = F.expr("cast(array() as array<struct<low: long, high: long>>)")
    result = texts.join(ranges, "key", "left").withColumn("removed", F.coalesce("removed", none))
    # Kept bytes stand before each removed range, from the end of the one before, and after the last.
    size = F.length("data")
    lows = F.concat(F.transform("removed", lambda r: r["low"]), F.array(size.cast("long")))
    highs = F.concat(F.array(F.lit(0).cast("long")), F.transform("removed", lambda r: r["high"]))
    stretches = F.zip_with(highs, lows, lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    cut = lambda r: F.substring("data", (r["x"] + 1).cast("int"), (r["y"] - r["x"]).cast("int"))
    kept = F.when(F.size("removed") == 0, F.col("data")).otherwise(
        F.aggregate(stretches, F.lit("").cast("binary"), lambda so_far, r: F.concat(so_far, cut(r))))
    return result.select("doc_id", size.cast("long").alias("n_bytes"), "removed", kept.alias("kept"))
