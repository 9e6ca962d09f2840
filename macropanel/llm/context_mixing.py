"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is read as lower-cased words and an end. A word is one piece, or two where punctuation ends
it. Common pieces are symbols of their own; all others share one symbol, behind which a known piece has
its own probability from the corpus counts, and an unknown one is spelled letter by letter. So every text
can be scored, and every word that the corpus holds counts, however large the corpus is.
Symbols are written in bits by a Huffman code. For each bit several predictors tell how often it was 1 in
training: after any context, near the same common word (which tells language and topic), and after the
same word. Their log odds are added with weights gated by how sure the last predictor is. The weights
start from learned ones and follow each text from its first to its last word.
"""

from __future__ import annotations

import heapq
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, compress, repeat
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.shared import materialize

#: Symbols: END ends a text, RARE stands for all pieces that are no symbols; common pieces follow by rank.
END, RARE = 0, 1

#: Weight sets, by how sure the last predictor is.
GATES = 8

#: Symbols of a text that are scored with the same weights; the weights move after each such step.
STEP = 64

#: Occurrences that make a piece a symbol, if their number allows it.
LEAST = 4

#: One in so many texts fits the first weights instead of filling the tables.
FITTING = 64

_PUNCTUATION = string.punctuation
_ENDING = _PUNCTUATION.encode()
_TAIL = b"\t"          # before punctuation that ends a word; no word holds white space
_LETTERS_BACK = (2, 3, 5)  # letters that a spelled letter's contexts reach back
_PART = 1 << 14        # symbols whose bits are counted together; their arrays fit a processor's cache
_SCORED = 1 << 14      # symbols that are scored together, give or take a text's step
_GROUP = 1 << 20       # bytes of text that are cut into words together
_HELD = 200_000        # words that a task counts before it sends their counts on
_BLOCK = 1 << 16  # counts that travel together
_SCALE = np.float32(0.1)  # tables hold tenths of a log odd
_GATE_OF = np.ceil(np.log2(1 + np.abs(np.arange(256).astype(np.uint8).view(np.int8).astype(float)))).clip(0, GATES - 1).astype(np.intp)
_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Code:
    """The steps that lead to each symbol in a binary tree (2 * node + turn), and each node's log odds."""

    size: np.ndarray
    first: np.ndarray
    steps: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class MixingModel:
    code: Code
    tables: np.ndarray   # int8: hashed predictor, slot
    weights: np.ndarray  # predictor (the one without context first), gate


@dataclass(frozen=True)
class Reading:
    """Some texts as symbols, with the contexts in which each symbol stands."""

    symbols: np.ndarray
    contexts: list[np.ndarray]
    texts: np.ndarray  # where each text starts; none is empty


def _tenths(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.round(odds / _SCALE), -127, 127).astype(np.int8)


def huffman_code(counts: np.ndarray) -> Code:
    """A code for every symbol; rare ones count as one in 2^24 at least, which bounds its depth."""
    n, least = len(counts), max(1, int(counts.sum()) >> 24)
    heap = [(max(c, least), s) for s, c in enumerate(counts.tolist())]
    heapq.heapify(heap)
    parent, turn, odds = np.full(2 * n - 1, 2 * n - 2), np.zeros(2 * n - 1, dtype=np.int64), np.zeros(n - 1)
    for node in range(n - 1):
        (low, left), (high, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[left, right]], turn[right], odds[node] = n + node, 1, np.log(high / low)
        heapq.heappush(heap, (low + high, n + node))
    at, rows, inner = np.arange(n), [], []
    while (below := at != 2 * n - 2).any():
        rows.append((parent[at] - n) * 2 + turn[at])
        inner.append(below)
        at = parent[at]
    inner = np.stack(inner, axis=1)
    size = inner.sum(axis=1)
    return Code(size.astype(np.int32), (np.cumsum(size) - size).astype(np.int32),
                np.stack(rows, axis=1)[inner].astype(np.uint32), _tenths(odds))


def cut_word(word: bytes) -> tuple[bytes, bytes]:
    """A word's pieces: what stands before the punctuation that ends it, and that punctuation (or nothing)."""
    stem = word.rstrip(_ENDING)
    return (stem, _TAIL + word[len(stem):]) if stem and len(stem) < len(word) else (word, b"")


def grouped(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """Words of the texts, for groups of texts of about equal size."""
    held, size = [], 0
    for text in texts:
        held.append(text.lower().split())
        size += len(text)
        if size >= _GROUP:
            yield held
            held, size = [], 0
    if held:
        yield held


class Vocabulary:
    """Common pieces as symbols, and the pieces of common words, so that few words are cut one by one."""

    def __init__(self, pieces: list[bytes], words: list[bytes]) -> None:
        self.symbol = {b"": -1} | {piece: RARE + 1 + rank for rank, piece in enumerate(pieces)}
        self.word = {word: 1 + rank for rank, word in enumerate(words)}  # 0: a text's end
        self.cut = np.array([(END, -1), *map(self._symbols, words)], dtype=np.int64).reshape(-1, 2)

        self.has_rest = np.r_[(self.cut == RARE).any(axis=1), True]  # last: words that are not common

    def _symbols(self, word: bytes) -> tuple[int, int]:
        stem, tail = cut_word(word)
        return self.symbol.get(stem, RARE), self.symbol.get(tail, RARE)

    def rest(self, words: list[bytes]) -> list[bytes]:
        """The words that are not common, and behind a space each piece that is no symbol."""
        found = []
        for word in words:
            if word not in self.word:
                found.append(word)
            found += [b" " + piece for piece in cut_word(word) if piece not in self.symbol]
        return found

    def read(self, texts: list[list[bytes]]) -> tuple[Reading, np.ndarray, np.ndarray]:
        """The texts' reading; each word's id (-1: not common) with an end after each text; where texts start there."""
        size = np.array([len(words) + 1 for words in texts])
        first = np.cumsum(size) - size
        ids = np.zeros(int(size.sum()), dtype=np.int64)
        is_word = np.ones(len(ids), dtype=bool)
        is_word[first + size - 1] = False
        flat = [word for words in texts for word in words]
        ids[is_word] = np.fromiter(map(self.word.get, flat, repeat(-1)), dtype=np.int64, count=len(flat))
        stem, tail = self.cut[ids].T.copy()
        is_other = ids[is_word] < 0
        if is_other.any():
            other = np.flatnonzero(is_word)[is_other]
            pairs = map(self._symbols, compress(flat, is_other.tolist()))
            stem[other], tail[other] = np.fromiter(chain.from_iterable(pairs), np.int64, 2 * len(other)).reshape(-1, 2).T

        # The commonest of the eight words before: later texts sort first, so that the own text's words win.
        text = np.repeat(np.arange(len(texts)), size)
        rank = np.where(stem == RARE, 1 << 30, stem) - (text << 32)
        common = np.r_[0, rank[:-1]]
        common[first] = (1 << 31) - (text[first] << 32)
        for back in (1, 2, 4):
            common[back:] = np.minimum(common[back:], common[:-back])
        common = (common + (text << 32)).astype(np.uint32) * _MIX
        has_tail = tail >= 0
        before = np.r_[END, stem[:-1] * 2 + has_tail[:-1]]
        before[first] = END
        length = 1 + has_tail
        start = np.cumsum(length) - length
        symbols = np.repeat(stem, length)
        symbols[start[has_tail] + 1] = tail[has_tail]
        own = np.repeat(before, length)
        own[start[has_tail] + 1] = stem[has_tail] * 2
        return Reading(symbols, [np.repeat(common, length), own.astype(np.uint32) * _MIX + np.uint32(1)], start[first]), ids, first


def asked_once(rest: list[bytes]) -> list[bytes]:
    """What ``Vocabulary.rest`` gives, where a word that is its own piece stands once, behind a line break."""
    found, word = [], None
    for string in rest:
        if string[:1] == b" " and string[1:] == word:
            found[-1] = b"\n" + word
        else:
            found.append(string)
        word = None if string[:1] == b" " else string
    return found


def read_letters(pieces: list[bytes]) -> Reading:
    """The letters of each piece and its end, a line break, after the letters before them in the same piece."""
    letters = np.frombuffer(b"\n".join([*pieces, b""]), dtype=np.uint8)
    size = np.array([len(piece) + 1 for piece in pieces])
    first = np.cumsum(size) - size
    own, hashed, contexts = np.arange(len(letters)) - np.repeat(first, size), np.zeros(len(letters), dtype=np.uint32), []
    for back in range(1, max(_LETTERS_BACK) + 1):
        hashed = (hashed + np.where(own >= back, np.roll(letters, back), 10) + np.uint32(back)) * _MIX
        if back in _LETTERS_BACK:
            contexts.append(hashed)
    return Reading(letters.astype(np.int64), contexts, first)


def _bits(code: Code, slot_bits: int, symbols: np.ndarray, contexts: list[np.ndarray]):
    """For every bit of some symbols: turn, node, slots in the tables; and each symbol's size and first bit."""
    size = code.size[symbols]
    before = np.cumsum(size) - size
    step = code.steps.take(np.arange(size.sum()) + np.repeat(code.first[symbols] - before, size))
    node, slots = step >> np.uint32(1), []
    mixed = node * np.uint32(0x85EBCA6B)
    for context in contexts:
        slot = np.repeat(context ^ context >> np.uint32(15), size)
        slot ^= mixed
        slot *= np.uint32(0xC2B2AE35)
        slot >>= np.uint32(32 - slot_bits)
        slots.append(slot)
    return (step & np.uint32(1)).astype(np.uint8), node, slots, size, before


Reader = Callable[[list[bytes]], Iterator[Reading]]


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in compressed form: all lowest bytes first, then the next ones, as far as the largest count needs."""
    used = max(1, -(-int(counts.max()).bit_length() // 8))
    planes = np.stack([(counts >> 8 * k).astype(np.uint8) for k in range(used)])
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_counts(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8).reshape(-1, _BLOCK)
    counts = planes[0].astype(np.int64)
    for k, plane in enumerate(planes[1:], 1):
        counts += plane.astype(np.int64) << 8 * k
    return counts


def _counted(read: Reader, code: Code, slot_bits: int, predictors: int):
    """Each task's counts of both turns per slot, in compressed blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((predictors, 2 << slot_bits), dtype=np.int32)
        one = np.int32(1)  # of the tables' own type: others are added 20 times slower
        for batch in batches:
            for reading in read(batch.column(0).to_pylist()):
                for low in range(0, len(reading.symbols), _PART):
                    part = slice(low, low + _PART)
                    turn, _, slots, _, _ = _bits(code, slot_bits, reading.symbols[part], [c[part] for c in reading.contexts])
                    for table, slot in zip(counts, slots):
                        # In order, as the tables are far larger than a processor's cache.
                        np.add.at(table, np.sort(slot << np.uint32(1) | turn).astype(np.intp), one)
        for k, table in enumerate(counts):
            blocks = table.reshape(-1, _BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * len(blocks), type=pa.int32()), pa.array(range(len(blocks)), type=pa.int32()),
                 pa.array([pack_counts(b) for b in blocks])], ["predictor", "block", "counts"])
    return run


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of blocks that follow each other with the same key; one sum at a time is held."""
    key, total = None, None
    row = lambda: pd.DataFrame({"predictor": [key[0]], "block": [key[1]], "counts": [pack_counts(total)]})
    for batch in batches:
        for predictor, block, counts in zip(batch["predictor"], batch["block"], batch["counts"]):
            values = unpack_counts(counts)
            if key == (predictor, block):
                total = total + values
            else:
                if key is not None:
                    yield row()
                key, total = (predictor, block), values
    if key is not None:
        yield row()


def count_contexts(texts: DataFrame, read: Reader, code: Code, slot_bits: int, predictors: int,
                   tasks: int) -> np.ndarray:
    """Log odds of a turn to 1 for every slot of every hashed predictor, from all ``texts`` (data).

    At most ``tasks`` tasks send fixed-size counts. These are added in two steps, so that no task
    reads one block from all others.
    """
    keys = "predictor int, block int, counts binary"
    sums = (texts.select("data").coalesce(tasks).mapInArrow(_counted(read, code, slot_bits, predictors), keys)
            .withColumn("share", F.spark_partition_id() % isqrt(tasks)))
    for by in (["predictor", "block", "share"], ["predictor", "block"]):
        sums = sums.repartition(*by).sortWithinPartitions(*by).select("predictor", "block", "counts")
        sums = sums.mapInPandas(_added, keys)
        sums = sums.withColumn("share", F.lit(0)) if "share" in by else sums

    def odds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for counts in batch["counts"]:
                n = unpack_counts(counts).reshape(-1, 2) + 0.3
                packed.append(_tenths(np.log(n[:, 1] / n[:, 0])).tobytes())
            yield batch.assign(counts=packed)

    tables = np.zeros((predictors, 1 << slot_bits), dtype=np.int8)
    for row in sums.select("predictor", "block", "counts").mapInPandas(odds, keys).toLocalIterator():
        part = np.frombuffer(row["counts"], dtype=np.int8)
        tables[row["predictor"], row["block"] * len(part):(row["block"] + 1) * len(part)] = part
    return tables


def fit_weights(texts: DataFrame, read: Reader, code: Code, tables: np.ndarray) -> np.ndarray:
    """First weights of the predictors for each gate: the mean of fits to parts of the texts, by their bits."""
    start = np.full((len(tables) + 1, GATES), 0.4)
    slot_bits = tables.shape[1].bit_length() - 1

    def fitted(symbols: np.ndarray, contexts: list[np.ndarray]) -> tuple[int, list[float]]:
        turn, node, slots, _, _ = _bits(code, slot_bits, symbols, contexts)
        x = np.stack([code.odds[node], *[table[slot] for table, slot in zip(tables, slots)]], axis=1)
        gate, found = _GATE_OF[x[:, -1].view(np.uint8)], start.copy()
        x = x * _SCALE
        for g in range(GATES):
            xg, yg = x[gate == g], turn[gate == g]
            for _ in range(6):
                p = 1 / (1 + np.exp(-(xg @ found[:, g])))
                slope = xg.T @ (yg - p) - 10 * (found[:, g] - start[:, g])
                found[:, g] += np.linalg.solve((xg * (p * (1 - p))[:, None]).T @ xg + 10 * np.eye(len(start)), slope)
        return len(turn), found.ravel().tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in read(batch.column(0).to_pylist()):
                parts = [slice(low, low + _PART) for low in range(0, len(r.symbols), _PART)]
                fits = [fitted(r.symbols[part], [c[part] for c in r.contexts]) for part in parts]
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in fits]), pa.array([w for _, w in fits])],
                                                 ["bits", "weights"])

    fits = texts.select("data").mapInArrow(run, "bits long, weights array<double>")
    means = (fits.select("bits", F.posexplode("weights").alias("place", "weight"))
             .groupBy("place").agg((F.sum(F.col("weight") * F.col("bits")) / F.sum("bits")).alias("weight")))
    for row in means.collect():
        start.flat[row["place"]] = row["weight"]
    return start


def log10_probabilities(model: MixingModel, reading: Reading, rate: float = 0.02) -> np.ndarray:
    """Log10 probability of each text.

    All texts are read side by side, STEP symbols at a time. Each has weights of its own, which
    move by the errors that they have just made and so never see a later symbol.
    """
    n, slot_bits = len(reading.texts), model.tables.shape[1].bit_length() - 1
    size = np.diff(np.r_[reading.texts, len(reading.symbols)])
    text = np.repeat(np.arange(n), size)
    step = (np.arange(len(text)) - np.repeat(reading.texts, size)) // STEP
    order = np.argsort(step, kind="stable")
    # Parts end with a text's step, and hold about as many symbols however many texts are read side by side.
    runs = np.flatnonzero((np.diff(text[order], prepend=-1) != 0) | (np.diff(step[order], prepend=-1) != 0))
    is_cut = (np.diff(step[order][runs], prepend=-1) != 0) | (np.diff(runs // _SCORED, prepend=-1) != 0)
    cuts = np.r_[runs[is_cut], len(order)]
    weights = [np.tile(w, n).astype(np.float32) * _SCALE for w in model.weights]
    total = np.zeros(n)
    for low, high in zip(cuts[:-1], cuts[1:]):
        part = order[low:high]
        turn, node, slots, bits, start = _bits(model.code, slot_bits, reading.symbols[part], [c[part] for c in reading.contexts])
        x = [model.code.odds.take(node), *[table.take(slot) for table, slot in zip(model.tables, slots)]]
        starts = np.diff(text[part], prepend=-1) != 0  # texts keep their order within a step
        own, lane = text[part][starts], np.cumsum(starts) - 1
        # Where each bit's weight stands: by its text and by how sure the last predictor is.
        place = np.repeat(lane * GATES, bits) + _GATE_OF.take(x[-1].view(np.uint8))
        rows = (own[:, None] * GATES + np.arange(GATES)).ravel()
        held = [w[rows] for w in weights]
        x = [t.astype(np.float32) for t in x]
        sign = turn.astype(np.float32) * 2 - 1
        odds = np.exp(np.clip(-sign * sum(w.take(place) * t for w, t in zip(held, x)), -30, 30))  # against the bit seen
        total[own] -= np.bincount(lane, np.add.reduceat(np.log1p(odds), start))
        error = sign * odds / (1 + odds)
        # The slope of the errors is at most a quarter of the squares, so that no move overshoots.
        squares = np.bincount(place, sum(t * t for t in x), minlength=len(rows)) * float(_SCALE) ** 2
        pace = rate / (1 + rate * squares / 4) * float(_SCALE) ** 2
        for w, t in zip(weights, x):
            w[rows] += np.bincount(place, error * t, minlength=len(rows)) * pace
    return total / np.log(10)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word binary, n) over all ``texts`` (data): A-Z lower-cased, cut at ASCII white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        counted = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), type=pa.binary()), pa.array(list(counts.values()), type=pa.int64())], ["word", "n"])
        for batch in batches:
            for group in grouped(batch.column(0).to_pylist()):
                for words in group:
                    counts.update(words)
                if len(counts) > _HELD:
                    yield counted()
                    counts.clear()
        yield counted()

    return texts.select("data").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame) -> DataFrame:
    """(piece binary, n, n_word) of all ``words`` (word, n) and their pieces, as cut_word cuts them.

    n tells how often a string is a piece, n_word how often it is a whole word; either may be 0.
    """
    word, n, none = F.col("word").cast("string"), F.col("n"), F.lit(0).cast("long")
    stem = F.rtrim(word, F.lit(_PUNCTUATION))
    tail = F.concat(F.lit(_TAIL.decode()), F.substring(word, F.length(stem) + 1, F.length(word)))
    row = lambda piece, n, n_word: F.struct(piece.alias("piece"), n.alias("n"), n_word.alias("n_word"))
    rows = F.when((stem == "") | (stem == word), F.array(row(word, n, n))).otherwise(
        F.array(row(word, none, n), row(stem, n, none), row(tail, n, none)))
    return (words.select(F.inline(rows)).groupBy("piece").agg(F.sum("n").alias("n"), F.sum("n_word").alias("n_word"))
            .select(F.col("piece").cast("binary").alias("piece"), "n", "n_word"))


def commonest(counts: DataFrame, key: str, limit: int, least: int) -> tuple[list[tuple[bytes, int]], int]:
    """Up to ``limit`` keys of ``counts`` (key, n), the most frequent first, and the n that they all reach."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count("*").alias("keys")).collect()
    held, reached = 0, 1 << 62
    for row in sorted(sizes, key=lambda r: -r["size"]):
        held += row["keys"]
        if held > limit or 1 << row["size"] < least:
            break
        reached = 1 << row["size"]
    rows = counts.where(F.col("n") >= reached).toLocalIterator()
    return sorted(((bytes(r[key]), r["n"]) for r in rows), key=lambda r: (-r[1], r[0])), reached


def learn_mixing(texts: DataFrame, read: Reader, counts: np.ndarray, predictors: int, fitting: Column) -> MixingModel:
    """Learn a model from ``texts`` (data): those marked ``fitting`` fit the weights, all others fill the tables.

    ``counts`` tells how often each symbol occurs. The tables grow with their sum, from 2^20
    slots to 2^23, which keeps a task's counts under 210 MB. Beyond eight tasks, each reads at least
    one symbol a slot, so that counts are sent in proportion to the texts, however these are partitioned.
    """
    code, symbols = huffman_code(counts), int(counts.sum())
    slot_bits = min(23, max(20, symbols.bit_length() - 4))
    tasks = max(8, symbols >> slot_bits)
    tables = count_contexts(texts.where(~fitting), read, code, slot_bits, predictors, tasks)
    return MixingModel(code, tables, fit_weights(texts.where(fitting).coalesce(tasks), read, code, tables))


def _letter_counts(pieces: DataFrame) -> np.ndarray:
    """How often each byte occurs in ``pieces`` (data); each ends with a line break."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, dtype=np.int64)
        for batch in batches:
            total += np.bincount(read_letters(batch.column(0).to_pylist()).symbols, minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), type=pa.int32()), pa.array(total)], ["letter", "n"])

    counts = np.zeros(256, dtype=np.int64)
    for row in pieces.mapInArrow(run, "letter int, n long").groupBy("letter").agg(F.sum("n").alias("n")).collect():
        counts[row["letter"]] = row["n"]
    return counts


def score_texts(docs: DataFrame, learned: Column, text: str = "text", frequent: int = 200_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``learned`` tells which documents the models learn from. base_score is the log10 probability
    by smoothed word counts, score that by context mixing. Null texts count as empty, and have their
    end as only token; repeated rows are scored and learned one by one; an empty table gives no rows.
    Up to ``frequent`` pieces are symbols of the model. All others meet their counts in a join.
    """
    data = docs.select("doc_id", F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary")).alias("data"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    training = data.where("learned")
    counts = materialize(word_counts(training), "word-counts")
    strings = materialize(piece_counts(counts), "piece-counts")
    pieces = strings.where("n > 0")
    ends = training.count()
    sums = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    total, distinct = sums["n"] + ends, sums["words"] + (ends > 0)
    whole = float(np.log10(total + 0.5 * (distinct + 1)))
    words, _ = commonest(counts, "word", frequent, least=2)
    common, reached = commonest(pieces, "piece", frequent, least=LEAST)
    vocabulary = Vocabulary([piece for piece, _ in common], [word for word, _ in words])
    base_of = np.r_[np.log10(np.array([ends, *[n for _, n in words]]) + 0.5) - whole, 0.0]  # last: words joined below

    # A piece that is no symbol: each known one gives up a part of its count, which unknown ones share.
    rare = pieces.where(F.col("n") < reached)
    seen = rare.agg(F.count("*").alias("pieces"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                    F.count(F.when(F.col("n") == 1, 1)).alias("once")).first()
    part = (seen["once"] + 0.5) / (seen["pieces"] + 1)
    unknown = float(np.log10(part * seen["pieces"] / seen["n"])) if seen["n"] else 0.0

    def read(texts: list[bytes]) -> Iterator[Reading]:
        return (vocabulary.read(group)[0] for group in grouped(texts))

    def read_pieces(texts: list[bytes]) -> Iterator[Reading]:
        return iter([read_letters(texts)] if texts else [])

    def one_in(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(FITTING)) == 0

    symbols = np.array([ends, seen["n"], *[n for _, n in common]], dtype=np.int64)
    model = learn_mixing(training, read, symbols, 2, one_in("doc_id"))
    spelled = rare.select(F.col("piece").alias("data"))
    letters = learn_mixing(spelled, read_pieces, _letter_counts(spelled), len(_LETTERS_BACK), one_in("data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, known, base, rest, score = [], [], [], [], []
            for group in grouped(batch.column(1).to_pylist()):
                reading, ids, first = vocabulary.read(group)
                size += [len(own) + 1 for own in group]
                known.append(np.add.reduceat((ids > 0).astype(np.int64), first) + (ends > 0))
                base.append(np.add.reduceat(base_of[ids], first))
                has_rest = vocabulary.has_rest[ids].tolist()
                rest += [asked_once(vocabulary.rest(list(compress(own, has_rest[low:low + len(own)]))))
                         for own, low in zip(group, first.tolist())]
                score.append(log10_probabilities(model, reading))
            if size:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(size), pa.array(np.concatenate(known)), pa.array(np.concatenate(base)),
                     pa.array(rest, type=pa.list_(pa.binary())), pa.array(np.concatenate(score))],
                    ["doc_id", "n_tokens", "known", "base", "rest", "score"])

    @F.pandas_udf("double")
    def spelling(pieces: pd.Series) -> pd.Series:
        cost, is_given = np.zeros(len(pieces)), pieces.notna().to_numpy()
        if is_given.any():
            cost[is_given] = log10_probabilities(letters, read_letters(pieces[is_given].tolist()))
        return pd.Series(cost)

    scored = materialize(data.select("doc_id", "data").mapInArrow(
        run, "doc_id long, n_tokens long, known long, base double, rest array<binary>, score double")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    # One join serves words and pieces: a string's counts as either stand in one row.
    asked, mark = F.col("asked"), F.substring("asked", 1, 1)
    is_word = mark != F.lit(" ").cast("binary")
    is_piece = ~is_word | (mark == F.lit("\n").cast("binary"))  # no word holds white space
    asked = scored.select("row", F.explode("rest").alias("asked")).select(
        "row", is_word.alias("is_word"), is_piece.alias("is_piece"),
        F.when(is_piece, F.expr("substring(asked, 2)")).otherwise(asked).alias("piece"))
    is_word, is_piece = F.col("is_word"), F.col("is_piece")
    n, n_word = F.coalesce("n", F.lit(0)), F.coalesce("n_word", F.lit(0))
    found = asked.join(strings, "piece", "left").select(
        "row", F.when(is_word, n_word).alias("n_word"), F.when(is_piece, n).alias("n"),
        spelling(F.when(is_piece & (n == 0), F.col("piece"))).alias("spelling"))
    more = found.groupBy("row").agg(
        F.count(F.when(F.col("n_word") > 0, 1)).alias("more_known"),
        F.sum(F.log10(F.col("n_word") + 0.5) - whole).alias("more_base"),
        F.sum(F.when(F.col("n") > 0, F.log10((F.col("n") - part) / (seen["n"] or 1)))
              .when(F.col("n") == 0, unknown + F.col("spelling"))).alias("more_score"))
    added = lambda own, other: (F.col(own) + F.coalesce(other, F.lit(0)))
    return scored.drop("rest").join(more, "row", "left").select(
        "doc_id", "n_tokens", added("known", "more_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        added("base", "more_base").alias("base_score"), added("score", "more_score").alias("score"))
