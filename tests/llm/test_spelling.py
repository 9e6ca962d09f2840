"""Spelling variants against comparing every pair of words. The words are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from macropanel.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(words: list[str | None], min_length: int, min_count: int, ratio: int) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in form.items()}
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def varied_words(seed: int) -> list[str | None]:
    random = np.random.default_rng(seed)
    letters = list("abcéß一üö")  # the last two count on one axis
    base = ["".join(random.choice(letters, random.integers(3, 7))) for _ in range(120)]
    rows: list[str | None] = [None, "", "ab"]
    for i, word in enumerate(base):
        rows += [word] * int(10 ** random.uniform(0, 2.3))
        for _ in range(3):
            at = int(random.integers(len(word)))
            changed = [word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1:],
                       word.replace("ü", "ö", 1)][i % 4]
            rows += [changed] * int(random.integers(1, 5))
    return rows


@pytest.mark.parametrize("leaf_words, sample_words", [(10_000, 40_000), (20, 60), (3, 1)])
def test_equals_comparing_all_pairs(spark, monkeypatch, leaf_words, sample_words):
    # Small leaves and samples bring out the dealing, and blocks of crowded leaves.
    monkeypatch.setattr(spelling.near_words, "__defaults__", (leaf_words, sample_words))
    words = varied_words(3)
    frame = spark.createDataFrame([(w, "own") for w in words], "word string, n string")
    got = [tuple(r) for r in spelling.group_spellings(frame, min_length=3, min_count=2, ratio=3).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(words, 3, 2, 3)


def test_letter_runs_and_empty_table(spark):
    rows = spark.createDataFrame([("Ärger AB_c don't ×É 漢", ), (None,)], "text string")
    assert [r[0] for r in rows.select(spelling.letter_runs("text")).collect()] == [
        ["Ärger", "ab", "c", "don", "t", "×É"], None]
    assert spelling.group_spellings(rows.select(rows.text.alias("word")).limit(0)).count() == 0
