"""SimHash near-dedup: fingerprints of word shingles, linked within a few differing bits.

Distances are taken on bit planes: 64 fingerprints stand side by side in the 64 bits of one
word per plane, and carry-save counters add up the differing planes of all 64 at once. A block
is abandoned as soon as every fingerprint in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.components import connected_components, local_components
from macropanel.llm.shared import map_whole_groups, materialize

#: Fingerprints of one bucket that a task compares with each other; larger buckets are split.
BLOCK_ROWS = 8192

# A byte's bits, each in a byte of its own: sums of up to 255 such words cannot overflow.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()
# The k lowest bits set, for k from 0 to 64.
_LOW_BITS = np.array([(1 << k) - 1 for k in range(65)], dtype=np.uint64)


def shingle_hashes(text: bytes, words_per_shingle: int, seed: int = 42) -> list[int]:
    """XXH64 of every run of words, lower-cased (A-Z) and joined by spaces; [] without words."""
    words = text.lower().split()
    if len(words) <= words_per_shingle:
        return [xxhash.xxh64_intdigest(b" ".join(words), seed)] if words else []
    ends = list(accumulate([len(w) + 1 for w in words]))
    joined, digest, k = b" ".join(words), xxhash.xxh64_intdigest, words_per_shingle - 1
    return [digest(joined[s:e - 1], seed) for s, e in zip([0, *ends], ends[k:])]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For runs of ``counts`` hashes: bits set in over half of each run; 0 for an empty run."""
    result = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    n = counts[full]
    pieces = -(-n // 255)
    first = np.cumsum(pieces) - pieces
    piece = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(n) - n, pieces) + piece * 255
    octets = hashes.view(np.uint8).reshape(-1, 8)
    sums = np.stack([np.add.reduceat(_SPREAD[octets[:, k]], starts) for k in range(8)], axis=1)
    sums = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64), first, axis=0, dtype=np.int64)
    bits = (2 * sums > n[:, None]).astype(np.uint8)
    result[full] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return result


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, text: str = "text") -> DataFrame:
    """(doc_id, fp long) of every document; texts without words, and nulls, get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hashes, counts = [], [], []
            for value in batch.column(1):
                own = shingle_hashes(value.as_py() or b"", words_per_shingle)
                counts.append(len(own))
                hashes += own
                if len(hashes) > 200_000:
                    found.append(majority_bits(np.array(hashes, dtype=np.uint64), np.array(counts)))
                    hashes, counts = [], []
            found.append(majority_bits(np.array(hashes, dtype=np.uint64), np.array(counts, dtype=int)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", F.col(text).cast("binary")).mapInArrow(run, "doc_id long, fp long")


def close_pairs(fp: np.ndarray, start: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), j < i, within ``radius`` bits; i is compared with start[i] to i - 1."""
    n = len(fp)
    padded = np.zeros(-(-n // 64) * 64, dtype=np.uint64)
    padded[:n] = fp
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    rows = np.flatnonzero(start < np.arange(n))
    blocks = (rows >> 6) - (start[rows] >> 6) + 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    ends = np.cumsum(blocks)
    for at in range(0, int(ends[-1]) if len(ends) else 0, 1 << 20):
        pair = np.arange(at, min(at + (1 << 20), ends[-1]))
        which = np.searchsorted(ends, pair, side="right")
        row = rows[which]
        word = (start[row] >> 6) + pair - (ends[which] - blocks[which])
        inside = _LOW_BITS[np.clip(row - 64 * word, 0, 64)] & ~_LOW_BITS[np.clip(start[row] - 64 * word, 0, 64)]
        row, word, near = _within(planes, fp, row, word, inside, radius)
        hit, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found.append((row[hit], word[hit] * 64 + bit))
    if not found:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _within(planes, fp, row, word, inside, radius):
    """Blocks with a fingerprint in reach of their row's: rows, words and the bits that are near."""
    counters = [np.zeros(len(row), dtype=np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros(len(row), dtype=np.uint64)
    for plane in range(64):
        carry = planes[plane][word] ^ -((fp[row] >> np.uint64(plane)) & np.uint64(1))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if plane % 8 == 7:
            above, equal = over.copy(), ~over
            for k in reversed(range(len(counters))):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    above |= equal & counters[k]
                    equal &= ~counters[k]
            near = inside & ~above
            alive = near != 0
            row, word, inside, over, near = row[alive], word[alive], inside[alive], over[alive], near[alive]
            counters = [c[alive] for c in counters]
    return row, word, near


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits; ``prints`` has fp and node.

    The 64 bits fall into radius + 2 parts. At most ``radius`` parts can differ, so two of them
    agree, and fingerprints meet in a bucket for every two parts. Buckets above BLOCK_ROWS are
    compared block by block. A task's links are sent on as stars, not as pairs.
    """
    size = -(-64 // (radius + 2))
    parts = [((1 << size) - 1) << k & (1 << 64) - 1 for k in range(0, 64, size)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = [signed(x | y) for x, y in combinations(parts, 2)]
    keyed = prints.select("fp", "node", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "value"))
    crowded = materialize(keyed.groupBy("part", "value").count().where(F.col("count") > BLOCK_ROWS)
                          .select("part", "value", F.ceil(F.col("count") / (BLOCK_ROWS // 2)).alias("blocks")),
                          "crowded")
    block = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = (keyed.join(crowded, ["part", "value"], "left").withColumn("block", block)
             .withColumn("other", other)
             .select("part", "value", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "fp", "node"))
    keys = ["part", "value", "low", "high"]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        change = (group[keys].to_numpy()[1:] != group[keys].to_numpy()[:-1]).any(axis=1)
        start = np.maximum.accumulate(np.where(np.r_[True, change], np.arange(len(group)), 0))
        i, j = close_pairs(group["fp"].to_numpy().view(np.uint64), start, radius)
        node = group["node"].to_numpy()
        nodes, lowest = local_components(node[i], node[j])
        linked = nodes != lowest
        return pd.DataFrame({"a": nodes[linked], "b": lowest[linked]})

    return map_whole_groups(dealt, keys, compare, "a long, b long")


def simhash_groups(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2,
                   text: str = "text") -> DataFrame:
    """Near-duplicate group of every document: (doc_id, fp, component_id).

    component_id is the smallest doc_id reachable through fingerprints at most ``radius`` bits
    apart. Equal fingerprints are compared once, so thousands of copies cost one row. Texts without
    words share fingerprint 0. A document without an id is linked to nothing and gets a null group.
    """
    prints = materialize(fingerprints(docs, words_per_shingle, text), "fingerprints")
    distinct = materialize(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")),
                           "distinct-fingerprints")
    groups = connected_components(near_links(distinct, radius))
    of_print = materialize(distinct.join(groups, "node", "left")
                           .select("fp", F.coalesce("component_id", "node").alias("component_id")), "groups")
    return prints.join(of_print, "fp", "left").select(
        "doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Documents without an id stay. Repeated rows of the kept id are reduced to one.
    """
    kept = (simhash_groups(docs, words_per_shingle, radius).where("doc_id = component_id")
            .select("doc_id").distinct())
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id is null").select(*named.columns))
