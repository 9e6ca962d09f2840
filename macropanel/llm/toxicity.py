"""Toxicity by a weighted grammar over clauses.

Words are read as classes: insult, threat, target, negation, report. A chain of finite-state
rewrites then tells an insult aimed at someone from a plain one, and a negated or a merely
reported one from both. Every class that is left in a clause adds its learned weight. The
insults themselves are learned as word stems from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Function words of English, German, Spanish and French that the grammar knows.
THREATS = "kill hurt destroy beat töten umbringen schlagen matar golpear tuer frapper".split()
TARGETS = "you your du dich dir ihr euch tú ti usted ustedes tu toi vous".split()
NEGATIONS = "not no never isn't kein keine nicht nie nunca jamás ne pas jamais".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte dijo escribió llamó dit écrit appelé".split()

#: Rewrites of a clause's classes, in order: I insult, H threat, Y target, N negation, R report.
GRAMMAR = [
    (regex.compile(r"H(?=.{0,3}Y)"), "T"),               # a threat needs someone that it is aimed at
    (regex.compile(r"(?<=Y.*)I|I(?=.*Y)"), "A"),         # an insult aimed at someone
    (regex.compile(r"(?<=N.{0,2})[IAT]"), "n"),          # "not an idiot"
    (regex.compile(r"(?<=R.*)[IAT]"), "r"),              # "they called him an idiot"
]
OUTPUTS = "IATnr"

#: Weights before any label is seen: bias, then OUTPUTS.
PRIOR = np.array([-4.0, 5.0, 6.0, 6.0, 2.0, 2.0])

_WORDS = regex.compile(r"[\p{L}']+")
_CLAUSE_ENDS = regex.compile(r"[.!?;:\n]")
_LAST_CLAUSE_END = regex.compile(r"(?r)[.!?;:\n]")  # searches backwards


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems ("idiot " is a whole word, "idiot" a beginning) and weights of bias and OUTPUTS."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]


class Grammar:
    """Counts what the rewrites leave in a text."""

    def __init__(self, stems: tuple[str, ...]):
        insults = [regex.escape(s.rstrip(), special_only=True) + r"\b" * s.endswith(" ") for s in stems]
        self.insult = regex.compile(r"\b(?:" + "|".join(insults) + ")") if insults else None
        self.marks = regex.compile(r"\b(?:" + "|".join([*insults, *(t + r"\b" for t in THREATS)]) + ")")
        self.known = {w: c for c, words in zip("HYNR", (THREATS, TARGETS, NEGATIONS, REPORTS)) for w in words}

    def classes(self, clause: str) -> str:
        return "".join([self.known.get(w) or ("I" if self.insult and self.insult.match(w) else ".")
                        for w in _WORDS.findall(clause)])

    def counts(self, text: str | None) -> list[int]:
        """Occurrences of each of OUTPUTS in the text's clauses."""
        text, done, found = (text or "").lower(), 0, [0] * len(OUTPUTS)
        while mark := self.marks.search(text, done):
            before = _LAST_CLAUSE_END.search(text, done, mark.start())
            start = before.end() if before else done
            after = _CLAUSE_ENDS.search(text, mark.end())
            done = after.end() if after else len(text)
            clause = self.classes(text[start:done])
            for pattern, output in GRAMMAR:
                clause = pattern.sub(output, clause)
            found = [n + clause.count(c) for n, c in zip(found, OUTPUTS)]
        return found


def _inputs(counts: np.ndarray) -> np.ndarray:
    """A constant and the damped counts: the second insult says less than the first."""
    return np.column_stack([np.ones(len(counts)), np.minimum(counts, 3) ** 0.5])


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000,
                   min_share: float = 0.02, min_docs: int = 3) -> ToxicityModel:
    """Learn stems and weights from documents labelled 0 or 1 (labels: doc_id, toxic).

    At most ``max_labelled`` labels are used, taken by a hash of doc_id. A stem is an insult if it
    is in ``min_share`` of the toxic documents (``min_docs`` at least) and 20 times rarer in
    others. Without labels the model has no stems and the prior weights.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    cut = lambda w: F.concat(F.transform(F.filter(F.array(*[F.lit(k) for k in range(3, 9)]), lambda k: k < F.length(w)),
                                         lambda k: F.substr(w, F.lit(1), k)), F.array(F.concat(w, F.lit(" "))))
    stems = (sample.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(words, cut)))).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs")))
    clean, toxic = (sample.agg(F.count(F.when(F.col("toxic") == 0, 1)), F.count(F.when(F.col("toxic") == 1, 1)))
                    .first())
    odds = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("docs") - F.col("toxic") + 0.5) / (clean + 1))
    rows = (stems.where(F.length("stem") > 3).where((F.col("toxic") >= max(min_docs, min_share * toxic)) & (odds >= 20))
            .orderBy(odds.desc(), "stem").limit(20_000).collect())
    found = _shortest_exact({r["stem"]: r["toxic"] for r in rows})
    counted = sample.select("toxic", "text").mapInPandas(_counter(found), "toxic int, counts array<int>").toPandas()
    if counted.empty:
        return ToxicityModel(found, tuple(PRIOR))
    weights = _fit(_inputs(np.stack(counted["counts"])), counted["toxic"].to_numpy(float))
    return ToxicityModel(found, tuple(weights.tolist()))


def _shortest_exact(found: dict[str, int]) -> tuple[str, ...]:
    """Of nested stems the longest that loses under a tenth of the documents, and none below it."""
    kept: list[str] = []
    for stem in sorted(found, key=lambda s: (len(s), s)):
        longer = max((n for s, n in found.items() if len(s) == len(stem) + 1 and s.startswith(stem)), default=0)
        if longer < 0.9 * found[stem] and not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return tuple(kept)


def _counter(stems: tuple[str, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = Grammar(stems)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "counts": [grammar.counts(t) for t in batch["text"]]})
    return run


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression drawn towards PRIOR, by Newton steps."""
    w = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (y - p) - ridge * (w - PRIOR)
        w += np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope), -1, 1)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a document is toxic.

    Null and empty texts get the score of a text without matches. An input column named score is
    replaced; all others stay.
    """
    weights = np.array(model.weights)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(model.stems)
        for batch in texts:
            counts = np.array([grammar.counts(t) for t in batch]).reshape(-1, len(OUTPUTS))
            yield pd.Series(1 / (1 + np.exp(-(_inputs(counts) @ weights))))

    return docs.withColumn("score", score(F.col("text").cast("string")))
