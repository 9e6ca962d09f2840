"""Quality classifier: ordinal regression of graded ratings on hashed text.

One weight vector, shared by all grades, turns a text into a number; ordered thresholds cut the
number line into grades. That gives each document an expected grade and the probability of
reaching any grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets of hashed byte trigrams; one more input is the share of words that repeat the word before.
BUCKETS = 2048


@dataclass(frozen=True)
class QualityModel:
    """Weight of each input, and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _trigram_buckets(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(21)


def _repeated_share(text: bytes) -> float:
    words = text.split()
    return sum(map(eq, words[1:], words)) / max(1, len(words))


def text_inputs(text: bytes) -> np.ndarray:
    """Share of the text's trigrams in each bucket, and the share of repeated words."""
    counts = np.bincount(_trigram_buckets(text), minlength=BUCKETS) if len(text) > 2 else np.zeros(BUCKETS)
    return np.append(counts / max(1, len(text) - 2), _repeated_share(text)).astype(np.float32)


def fit_ordinal(x: np.ndarray, grades: np.ndarray, n_grades: int, ridge: float = 1e-4,
                steps: int = 300, rate: float = 0.05) -> QualityModel:
    """Cumulative-link fit: P(grade <= k) = logistic(threshold[k] - weights . x)."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-4
    z = ((x - centre) / scale).astype(np.float32)  # products below stay in this type: others copy z each time
    share = np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / len(grades)
    cuts = np.log((share + 1e-3) / (1 - share + 1e-3)) + 1e-3 * np.arange(n_grades - 1)
    w, moments = np.zeros(z.shape[1]), None
    for step in range(1, steps + 1):
        f = (z @ w.astype(np.float32)).astype(float)
        edge = np.column_stack([np.zeros(len(f)), 1 / (1 + np.exp(f[:, None] - cuts)), np.ones(len(f))])
        each = np.arange(len(f))
        low, high = edge[each, grades], edge[each, grades + 1]
        width = np.maximum(high - low, 1e-9)
        slope_cuts = np.zeros(n_grades + 1)
        np.add.at(slope_cuts, grades + 1, high * (1 - high) / width)
        np.add.at(slope_cuts, grades, -low * (1 - low) / width)
        slope = np.concatenate([(low + high - 1).astype(np.float32) @ z / len(f) - ridge * w, slope_cuts[1:-1] / len(f)])
        first, second = moments or (np.zeros_like(slope), np.zeros_like(slope))
        moments = first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, cuts = w + move[:len(w)], np.maximum.accumulate(cuts + move[len(w):])
    weights = w / scale
    return QualityModel(weights, cuts + weights @ centre)


def learn_quality(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = 6_000) -> QualityModel:
    """Fit on documents rated 0 to ``n_grades`` - 1 (ratings: doc_id, grade).

    At most ``max_rated`` ratings are used, taken by a hash of doc_id; texts enter whole. Without
    ratings every text gets the same, even chances.
    """
    chosen = (ratings.where(F.col("grade").between(0, n_grades - 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("grade").cast("int")).orderBy(F.xxhash64("doc_id"), "grade").limit(max_rated))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_inputs(t.as_py() or b"").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, type=pa.binary())], ["grade", "x"])

    rated = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("grade", F.col("text").cast("binary")).mapInArrow(run, "grade int, x binary").toPandas())
    if rated.empty:
        even = np.arange(1, n_grades) / n_grades
        return QualityModel(np.zeros(BUCKETS + 1), np.log(even / (1 - even)))
    x = np.frombuffer(b"".join(rated["x"]), dtype=np.float32).reshape(len(rated), -1)
    return fit_ordinal(x, rated["grade"].to_numpy(int), n_grades)


def grade_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, expected_grade, p_at_least): the k-th of p_at_least is P(grade >= k + 1).

    Every row of ``docs`` gets one row; null texts are graded as empty ones.
    """
    weights, cuts = model.weights, model.thresholds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f = np.zeros(batch.num_rows)
            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or b""
                if len(text) > 2:
                    f[i] = weights[_trigram_buckets(text)].mean() + weights[-1] * _repeated_share(text)
            tail = 1 / (1 + np.exp(cuts - f[:, None]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tail.sum(axis=1)), pa.array(tail.tolist(), type=pa.list_(pa.float64()))],
                ["doc_id", "expected_grade", "p_at_least"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, expected_grade double, p_at_least array<double>")
