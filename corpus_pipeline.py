"""A training corpus from raw documents, in five stages that are each written and read again.

Null texts count as empty ones, and repeated rows as copies, of which near-copy removal leaves one.
Empty tables stay empty. Further columns of the documents pass through up to the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm import bpe, line_dedup, mixing, queries, simhash, toxicity
from macropanel.llm.shared import materialize


def _apply(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` leaves of ``docs``, with their own columns.

    It sees id, text and source under their names and all other columns under private ones, so
    none can be taken for a column that it adds.
    """
    private = {c: f"_own{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    left = operator(docs.withColumnsRenamed(private))
    return left.select(*[F.col(private.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the folder's labels, does not reject."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _apply(docs, lambda d: toxicity.score_toxicity(d, model).where("score < 0.7"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that fill their source's pages; n_chars follows the text."""
    return _apply(docs, line_dedup.drop_boilerplate).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _apply(docs, simhash.drop_near_copies)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return _apply(docs, lambda d: mixing.emit_copies(mixing.mix_sources(d)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids as little-endian 32-bit integers."""
    return bpe.encode_documents(docs, queries.default_rank_file()).select("doc_id", "n_tokens", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents; the last stage's rows come back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
