"""Grouping spelling variants: words one letter apart, found with k-d trees over letter counts.

A word is a point whose coordinates say how often it has each letter. Inserting a letter raises
one coordinate by one, deleting lowers one, replacing does both; so a word's neighbours lie at
a distance of at most two, and those of one length pair in a small box around it. The search goes
down the tree, enters only parts that the box reaches, and compares the letters in order last.

The upper levels of the tree, fitted on a bounded sample, deal the words out over tasks: each word is
stored in one leaf and sent to the few leaves that its box reaches. There a tree of its own finds
the pairs. A leaf that holds far more words than planned is searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.shared import broadcast_if_small, map_whole_groups, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AXES = 32  # a to z, and six that all other letters share
FREE, BARRED = -1, -2  # a step up or down that is still open, or not part of the edit


def letter_runs(text: str | Column, at_least: int = 1) -> Column:
    """Runs of Latin letters (A to Z, and U+00C0 to U+00FF) as an array, A to Z in lower case; null for null."""
    pattern = rf"[a-zÀ-ÿ]{{{at_least},}}"
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(pattern), 0)


def letters_of(words: np.ndarray, length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.asarray(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    axis = np.where((letters >= 97) & (letters <= 122), letters - 97, 26 + letters % 6)
    counts, rows = np.zeros((len(letters), AXES), np.int16), np.arange(len(letters))
    for column in axis.T:
        counts[rows, column] += 1
    return counts


class Tree:
    """A k-d tree over letter counts; its leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.splits: list[tuple[int, int, int, int] | int] = []  # axis, highest count below, below, above; or a leaf
        self.members: list[np.ndarray] = []
        self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf_size: float) -> int:
        node = len(self.splits)
        self.splits.append(len(self.members))
        if len(rows) > leaf_size:
            own = points[rows]
            share = np.stack([(own <= t).mean(axis=0) for t in range(3)])
            high, axis = np.unravel_index(np.abs(share - 0.5).argmin(), share.shape)
            below = own[:, axis] <= high
            if 0 < below.sum() < len(rows):
                self.splits[node] = (int(axis), int(high), self._grow(points, rows[below], leaf_size),
                                     self._grow(points, rows[~below], leaf_size))
                return node
        self.members.append(rows)
        return node

    def reach(self, counts: np.ndarray, up: int = BARRED, down: int = BARRED) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that each point reaches by one step up and one down, where these are ``FREE``: (leaf, rows).

        A step is spent on the axis whose border it crosses, and the point stays moved there.
        """
        n = len(counts)
        todo = [(0, np.arange(n), np.full(n, up), np.full(n, down))] if n else []
        while todo:
            node, rows, ups, downs = todo.pop()
            split = self.splits[node]
            if isinstance(split, int):
                yield split, rows
                continue
            axis, high, below, above = split
            place = counts[rows, axis] + (ups == axis) - (downs == axis)
            low = place <= high
            rising = (place == high) & (ups == FREE) & (downs != axis)
            falling = (place == high + 1) & (downs == FREE) & (ups != axis)
            for child, stay, step in ((above, ~low, rising), (below, low, falling)):
                go = stay | step
                if go.any():
                    moved_up, moved_down = ups[go], downs[go]
                    (moved_up if child == above else moved_down)[step[go]] = axis
                    todo.append((child, rows[go], moved_up, moved_down))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether letters ``a[i]`` become ``b[i]`` by one letter replaced, or put in where ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.cumprod(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


def near_pairs(asked: np.ndarray, stored: np.ndarray, leaf_size: int = 96) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asked``, row of ``stored``) one edit apart; each argument holds letters of words of one length."""
    longer = stored.shape[1] - asked.shape[1]
    points, places = letter_counts(stored), letter_counts(asked)
    tree = Tree(points, leaf_size)
    points, places = points.astype(np.float32), places.astype(np.float32)
    squares, found = (points ** 2).sum(axis=1), [(np.empty(0, int), np.empty(0, int))]
    for leaf, rows in tree.reach(places, FREE if longer >= 0 else BARRED, FREE if longer <= 0 else BARRED):
        members = tree.members[leaf]
        for start in range(0, len(rows), 1 << 14):
            own = rows[start:start + (1 << 14)]
            near = places[own]
            distance = (near ** 2).sum(axis=1)[:, None] + squares[members] - 2 * near @ points[members].T
            # One step, or one each way; none if both letters share an axis. The letters' order decides.
            q, p = np.nonzero(distance <= (1 if longer else 2))
            q, p = own[q], members[p]
            a, b = (asked[q], stored[p]) if longer >= 0 else (stored[p], asked[q])
            right = one_edit_apart(a, b)
            found.append((q[right], p[right]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _best_near(frame: pd.DataFrame) -> pd.DataFrame:
    """Per asked word of whole leaves: how many stored words are near, and the most frequent of them."""
    out = []
    for _, leaf in frame.groupby(["length", "leaf", "asked_block", "stored_block"], sort=False):
        stored = leaf[leaf.stored]
        if stored.empty:
            continue
        length = int(stored.length.iloc[0])
        letters = letters_of(stored.word.to_numpy(), length)
        asked_words = leaf[~leaf.stored]
        sizes = asked_words.word.str.len()
        for size in (length - 1, length, length + 1):
            asked = asked_words[sizes == size]
            if size < 1 or asked.empty:
                continue
            q, p = near_pairs(letters_of(asked.word.to_numpy(), size), letters)
            pairs = pd.DataFrame({"word": asked.word.to_numpy()[q], "near": stored.word.to_numpy()[p],
                                  "near_n": stored.n.to_numpy()[p]})
            if len(pairs):
                pairs = pairs.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
                best = pairs.drop_duplicates("word")
                out.append(best.assign(n_near=pairs.groupby("word").size().reindex(best.word).to_numpy()))
    columns = ["word", "n_near", "near", "near_n"]
    return pd.concat(out)[columns] if out else pd.DataFrame(columns=columns)


def near_words(counted: DataFrame, leaf_words: int = 10_000, sample_words: int = 40_000) -> DataFrame:
    """For each word with one or more near words: word, n_near, and near and near_n, the most frequent of them.

    ``counted`` has distinct words with their counts ``n``. Two words are near if one letter was put
    in, left out or replaced. Of equally frequent near words the first by code point counts. About
    ``sample_words`` words choose the upper splits; every word is stored and asked.
    """
    share = min(1.0, sample_words / max(counted.count(), 1))
    in_sample = F.xxhash64("word").bitwiseAND((1 << 20) - 1) < round(share * (1 << 20))
    sample = np.array([r[0] for r in counted.where(in_sample).select("word").collect()], object)
    sizes = np.array([len(w) for w in sample], int)
    trees = {int(size): Tree(letter_counts(letters_of(sample[sizes == size], int(size))), leaf_words * share)
             for size in np.unique(sizes)}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each word once to the leaf that stores it, and once to every leaf that it asks."""
        for batch in batches:
            length, dealt = batch.word.str.len().to_numpy(int), []
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                counts = letter_counts(letters_of(batch.word.to_numpy()[own], int(size)))
                for to, stored, up, down in ((size, True, BARRED, BARRED), (size, False, FREE, FREE),
                                             (size + 1, False, FREE, BARRED), (size - 1, False, BARRED, FREE)):
                    tree = trees.get(int(to))
                    leaves = tree.reach(counts, up, down) if tree else [(0, np.arange(len(own)))]
                    dealt += [(own[rows], to, leaf, stored) for leaf, rows in leaves]
            if dealt:
                rows, *place = zip(*dealt)
                out = batch.iloc[np.concatenate(rows)].reset_index(drop=True)
                for name, values in zip(("length", "leaf", "stored"), place):
                    out[name] = np.repeat(values, [len(r) for r in rows])
                yield out

    dealt = materialize(counted.select("word", "n").mapInPandas(
        deal, "word string, n long, length int, leaf int, stored boolean"), "dealt")

    def blocks(stored: bool, size: int) -> Column:
        return F.ceil(F.count(F.when(F.col("stored") == stored, 1)) / size).cast("int")

    # One block each, unless the words are more alike than the sample told.
    leaves = (dealt.groupBy("length", "leaf")
              .agg(blocks(True, 4 * leaf_words).alias("stored_blocks"), blocks(False, 16 * leaf_words).alias("asked_blocks"))
              .where("stored_blocks > 0 AND asked_blocks > 0"))

    def block(side: str, own: Column) -> Column:
        count = F.col(f"{side}_blocks")
        all_of_them = F.sequence(F.lit(0), count - 1)
        return F.explode(F.when(own, F.array(F.pmod(F.hash("word"), count))).otherwise(all_of_them)).alias(f"{side}_block")

    placed = (dealt.join(broadcast_if_small(leaves), ["length", "leaf"])
              .select("*", block("stored", F.col("stored"))).select("*", block("asked", ~F.col("stored")))
              .drop("stored_blocks", "asked_blocks"))
    found = map_whole_groups(placed, ["length", "leaf", "stored_block", "asked_block"], _best_near,
                             "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def group_spellings(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word's usual spelling: word, form, root, n, n_near, form_n.

    ``words`` has one row per occurrence, in a column ``word``. Words shorter than ``min_length``
    code points or rarer than ``min_count`` are left out, nulls too. ``form`` is the most frequent near
    word, if it is at least ``ratio`` times as frequent as the word itself, and ``root`` the last form
    that following forms leads to. An empty table gives no rows; other columns are ignored.
    """
    counted = materialize(
        words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count), "words")
    has_form = F.col("near_n") >= ratio * F.col("n")
    linked = materialize(
        counted.join(near_words(counted), "word", "left")
        .select("word", F.when(has_form, F.col("near")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(has_form, F.col("near_n")).alias("form_n")), "spellings")
    # Every step multiplies the count, so there are few; each round doubles the steps taken.
    ahead = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        next_step = ahead.select(F.col("word").alias("root"), F.col("root").alias("_last"))
        if ahead.join(next_step, "root", "left_semi").isEmpty():
            break
        ahead = materialize(ahead.join(next_step, "root", "left").select("word", F.coalesce("_last", "root").alias("root")),
                            "roots")
    return (linked.join(ahead, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
