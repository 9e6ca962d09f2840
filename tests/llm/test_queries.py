"""Whole queries on small tables with odd rows, against results worked out without Spark.

All texts are made up for the tests.
"""

import hashlib
import importlib.util
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from macropanel.llm import bpe, queries

ROOT = Path(queries.__file__).parents[2]
RANDOM = np.random.default_rng(8)
WORDS = ["".join(RANDOM.choice(list("abdeiklmnorstu"), 6)) for _ in range(400)]


def text(words: int) -> str:
    return " ".join(RANDOM.choice(WORDS, words)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with nulls, blanks, copies, a shared passage and columns named like results; labels."""
    folder = tmp_path_factory.mktemp("tables")
    shared, copy = text(90), text(60)
    texts = [None, "", " \n\t", "Ünï \U0001f600 çode", *[f"{text(20)} {shared} {text(9)}" for _ in range(3)],
             *[copy] * 6, *[text(int(n)) for n in RANDOM.integers(1, 200, 150)]]
    rows = [(i, t, "en", None if i % 11 == 0 else f"site{i % 4}", len(t or ""), "own", -1) for i, t in enumerate(texts)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, size int")
     .write.parquet(f"{folder}/documents.parquet"))
    (spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")
     .write.parquet(f"{folder}/labels.parquet"))
    return str(folder), {r[0]: r for r in rows}


def lower(text: str | None) -> str:
    """A to Z in lower case, other letters as they are."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def by_id(df):
    rows = df.toPandas()
    assert rows.doc_id.is_unique
    return rows.set_index("doc_id")


def test_mixed_sources(spark, tables):
    folder, docs = tables
    got = by_id(queries.mixed_sources(spark, folder))
    size = {i: len((r[1] or "").split()) for i, r in docs.items()}
    total = Counter()
    for i, r in docs.items():
        total[r[3]] += size[i]
    sources = sorted((s for s in total if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, free, left = {}, set(sources), 1.5 * sum(size.values())
    while True:  # fill up by weight; what a source cannot take goes to the others
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        full = {s for s in free if share[s] > 2 * total[s]}
        if not full:
            break
        target |= {s: 2 * total[s] for s in full}
        left -= sum(2 * total[s] for s in full)
        free -= full
    target |= share
    for i, r in docs.items():
        row = got.loc[i]
        assert (row["size"], row.source_size) == (size[i], total[r[3]])
        assert abs(row.target - target[r[3]]) < 1e-6 and row.taken <= 2 * size[i]


def test_documents_without_repeats(spark, tables):
    folder, docs = tables
    got = by_id(queries.documents_without_repeats(spark, folder))
    data = {i: (r[1] or "").encode() for i, r in docs.items()}
    seen = Counter(b[at:at + 400] for b in data.values() for at in range(len(b) - 399))
    removed = 0
    for i, b in data.items():
        gone = np.zeros(len(b) + 2, bool)
        for at in range(len(b) - 399):
            if seen[b[at:at + 400]] > 1:
                gone[at + 1:at + 401] = True
        kept = bytes(x for x, g in zip(b, gone[1:]) if not g)
        assert tuple(got.loc[i, ["n_bytes", "n_removed", "n_spans", "kept_sha256"]]) == (
            len(b), gone.sum(), (gone[1:] & ~gone[:-1]).sum(), hashlib.sha256(kept).hexdigest())
        removed += gone.sum()
    assert removed


def test_document_tokens(spark, tables):
    folder, docs = tables
    got = by_id(queries.document_tokens(spark, folder))
    codec = tiktoken.Encoding("own", pat_str=bpe.PIECES, special_tokens={},
                              mergeable_ranks=bpe.read_ranks(queries.default_rank_file()))
    for i, r in docs.items():
        ids = codec.encode_ordinary(r[1] or "")
        assert tuple(got.loc[i, ["n_tokens", "ids_sha256", "decoded_sha256"]]) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256((r[1] or "").encode()).hexdigest())


def test_near_copies(spark, tables):
    folder, docs = tables
    got = by_id(queries.near_copies(spark, folder))
    prints = {}
    for i, r in docs.items():
        words = lower(r[1]).split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    assert {i: (got.fingerprint[i], got.component_id[i]) for i in prints} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_folds_thresholds_and_known_words(spark, tables):
    folder, docs = tables
    fold = {i: crc32(str(i).encode()) for i in docs}
    toxic = by_id(queries.document_toxicity(spark, folder))
    assert toxic.score.between(0, 1).all() and ((toxic.score >= 0.7) == (toxic.predicted == 1)).all()
    likely = by_id(queries.document_likelihood(spark, folder))
    tokens = {i: [*lower(r[1]).split(), None] for i, r in docs.items()}
    counts = Counter(w for i, ws in tokens.items() if fold[i] % 5 != 1 for w in ws)
    n = sum(counts.values())
    for i, words in tokens.items():
        assert toxic.held_out[i] == (fold[i] % 3 == 1)
        base = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in words)
        assert tuple(likely.loc[i, ["held_out", "n_tokens", "n_known", "train_tokens"]]) == (
            fold[i] % 5 == 1, len(words), sum(w in counts for w in words), n)
        assert np.isclose(likely.base_score[i], base) and likely.score[i] < 0
    quality = by_id(queries.document_quality(spark, folder))
    assert ((quality.p_acceptable >= 0.5) == quality.kept).all() and len(quality) == len(docs)


def test_shards(spark, tables):
    folder, docs = tables
    got = by_id(queries.document_shards(spark, folder))
    for i, r in docs.items():
        data = (r[1] or "").encode()
        assert (got["size"][i], got.text_crc32[i]) == (len(data) + 16, crc32(data))
    counts = Counter(got.shard)
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) <= 1


def test_pipeline_keeps_columns_named_like_results(spark, tables):
    spec = importlib.util.spec_from_file_location("corpus_pipeline", ROOT / "corpus_pipeline.py")
    pipeline = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(pipeline)
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, before, folder).checkpoint()
        assert after.dtypes == docs.dtypes, name
        assert {tuple(r) for r in after.select("score", "size").distinct().collect()} == {("own", -1)}
        before = after
    assert before.where(F.col("n_chars") != F.coalesce(F.length("text"), F.lit(0))).count() == 0
    tokens = pipeline.run(spark, folder).toPandas()
    copies = {i for i, r in rows.items() if r[1] == rows[7][1]}
    assert len(copies) == 6 and len(set(tokens.doc_id) & copies) <= 1
    assert tokens.columns.tolist() == ["doc_id", "n_tokens", "ids"]
