"""The corpus operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm import bpe, line_dedup, mixing, neighbours, quality, sharding, simhash, toxicity
from macropanel.llm.context_mixing import score_texts
from macropanel.llm.near_vectors import near_vector_groups
from macropanel.llm.repeats import remove_repeats
from macropanel.llm.shared import materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(docs, size=F.col("size"))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is kept for training.

    Graded ratings come from the labels: 0 poor, 1 well written but toxic, 2 good. Documents are
    kept when grade 1 is more likely reached than not. One fold of five is held out of the fit.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.col("toxic"))
    ratings = labels.where(_fold(5) != 1).select("doc_id", grade.alias("grade"))
    graded = quality.grade_documents(docs, quality.learn_quality(docs, ratings, n_grades=3))
    reached = F.col("p_at_least")
    return graded.select("doc_id", F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out"), "expected_grade",
                         reached[0].alias("p_acceptable"), reached[1].alias("p_good"),
                         (reached[0] >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold of three is held out of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(_fold(3) != 1))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents")
    encoded = bpe.encode_documents(docs, rank_file or default_rank_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def default_rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it is in."""
    groups = simhash.simhash_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that fill its source's pages."""
    docs = line_dedup.drop_boilerplate(_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "source", "text", "lines_dropped")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.expr("vec_id % 20 = 0"), k=20)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of every vector, within its label."""
    return near_vector_groups(_table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    left = remove_repeats(_table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["high"] - r["low"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; one fold of five is held out of the learning."""
    scored = score_texts(_table(spark, tables_dir, "documents"), learned=_fold(5) != 1)
    return scored.select("doc_id", F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row count, cut from a curve through source, language and length."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    sharded = sharding.shard_rows(materialize(docs, "sizes"), ["source", "lang", "size"], n_shards=40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
