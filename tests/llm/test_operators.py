"""The corpus operators against brute force, on small rows made up for the tests."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from macropanel.llm import bpe, line_dedup, mixing, quality, simhash, toxicity
from macropanel.llm.context_mixing import (
    END, GATES, RARE, STEP, MixingModel, Reading, Vocabulary, _bits, asked_once, count_contexts, huffman_code,
    log10_probabilities, pack_counts, read_letters, score_texts, unpack_counts, word_counts,
)
from macropanel.llm.near_vectors import near_vector_groups
from macropanel.llm.neighbours import nearest_neighbours
from macropanel.llm.repeats import remove_repeats

RANDOM = np.random.default_rng(5)
SYLLABLES = "ka to mi re lu san dor vi pe na".split()


def made_up_text(words: int) -> str:
    return " ".join("".join(RANDOM.choice(SYLLABLES, RANDOM.integers(1, 5))) for _ in range(words))


ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "one", ""), (5, "one", "b"), (None, "no id", "b")]


def test_mix_meets_targets_and_caps(documents):
    rows = ODD + [(i, "word " * (1 + i % 7), "ab"[i % 2] if i % 5 else "c") for i in range(10, 3000)]
    got = mixing.mix_sources(documents(rows)).toPandas()
    assert len(got) == len(rows) and (got.copies <= 2).all()
    taken = (got["size"] * got.copies).groupby(got.source.fillna("~")).sum()
    target = got.groupby(got.source.fillna("~")).target.first()
    large = target > 500
    assert (abs(taken - target)[large] < 0.1 * target[large]).all()
    assert abs(target.sum() - 1.5 * got["size"].sum()) < 1e-6
    assert mixing.mix_sources(documents([])).count() == 0


def test_line_dedup_drops_only_lines_of_many_pages(documents):
    rows = [(i, f"Menu | Home\nown line {i}", "site") for i in range(50)] + ODD
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(rows)).collect()}
    assert got[7 + 10] == "own line 17" and got[None] == "no id" and len(got) == 51
    assert line_dedup.drop_boilerplate(documents([])).count() == 0


def test_line_dedup_keeps_a_page_with_many_copies(documents):
    rows = [(i, f"Menu | Home\nown line {i}", "site") for i in range(40)]
    copies = [(i, "Menu | Home\nfirst line\nsecond line", "site") for i in range(40, 60)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(rows + copies)).collect()}
    assert {got[i] for i in range(40, 60)} == {"first line\nsecond line"} and got[7] == "own line 7"


def test_line_dedup_treats_small_and_large_hosts_alike(documents):
    rows = [(n * 10 + i, f"own line {i}" + "\nMenu | Home" * (i % 10 == 0) + "\nSee also" * (i % 50 < 2), f"site{n}")
            for n in (50, 1000) for i in range(n)]
    left = "\n".join(r.text for r in line_dedup.drop_boilerplate(documents(rows)).collect())
    assert "Menu" not in left and left.count("See also") == 2 + 40 and left.count("own line") == 1050


def test_simhash_groups_match_all_pairs(documents):
    base = made_up_text(80)
    texts = [base, base + " ka", base.upper(), *[made_up_text(80) for _ in range(40)], "", None, "one", "one"]
    got = simhash.simhash_groups(documents([(i, t, "s") for i, t in enumerate(texts)])).toPandas().set_index("doc_id")
    prints = got.fp.to_numpy().view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    label = got.index.to_numpy().copy()
    for _ in texts:
        label = np.array([label[n].min() for n in near])
    assert (got.component_id == label).all()
    assert got.component_id[2] == 0 and got.fp[len(texts) - 3] == 0


def test_crowded_simhash_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 4)
    prints = [(int(k), int(k)) for k in range(64)]  # all in the same buckets
    links = simhash.near_links(spark.createDataFrame(prints, "fp long, node long"), 2)
    from macropanel.llm.components import connected_components
    assert {r.component_id for r in connected_components(links).collect()} == {0}


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_matches_tiktoken_and_round_trips(documents, rank_file):
    texts = [made_up_text(60), "a  b \n c\n\n d!!!! it's 12 ½  x", "!" * 300, "\0 null <|endoftext|>", "", None]
    got = bpe.encode_documents(documents([(i, t, "s") for i, t in enumerate(texts)]), rank_file).collect()
    codec = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})
    for row in got:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == codec.encode_ordinary(text)
        assert row.decoded.decode() == text


def test_edits_and_appends_give_the_encoding_from_scratch(rank_file):
    encoder = bpe.PrefixEncoder(bpe.read_ranks(rank_file))
    piece = bpe.EditablePiece(encoder, made_up_text(80).encode())
    piece.append(b"tokami")
    piece.replace(40, 45, b"xyzzy and")
    assert piece.ids() == encoder.walk(encoder.extend(piece.data, [-1]))


def test_remembered_units_stay_bounded(rank_file):
    encoder = bpe.TextEncoder(bpe.BatchEncoder(bpe.read_ranks(rank_file)))
    first = encoder.encode(["tokens of a text"])
    encoder.packed |= {f" made up {i}": b"" for i in range(300_000)}
    assert encoder.encode(["tokens of a text"]) == first
    assert set(encoder.packed) == {"tokens", " of", " a", " text"}


def test_toxicity_learns_stems_and_leaves_clean_texts(documents, spark):
    # "grolm" is an insult invented for this test.
    rows = [(i, made_up_text(30) + (" you grolm. " if i % 4 == 0 else ". ") + made_up_text(5), "s") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = documents(rows + [(1000, None, "s"), (1001, "", "s")])
    got = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).toPandas().set_index("doc_id")
    assert all((got.score[i] >= 0.7) == (i % 4 == 0) for i in range(400))
    assert got.score[1000] == got.score[1001] < 0.5
    assert toxicity.learn_toxicity(docs, labels.limit(0)).stems == ()


def test_toxicity_clauses_start_at_the_nearest_end_however_far():
    # "grolm" is an insult invented for this test.
    grammar = toxicity.Grammar(("grolm ",))
    for words in (5, 500):
        assert grammar.counts("She said hello to you. " + "kato " * words + "grolm") == [1, 0, 0, 0, 0]


def test_quality_grades_follow_ratings(documents, spark):
    text = lambda i: [lambda: "$$$ ### " * 20, lambda: made_up_text(20) + " ## " * 8, lambda: made_up_text(40)][i % 3]()
    docs = documents([(i, text(i), "s") for i in range(900)] + [(1000, None, "s")])
    ratings = spark.createDataFrame([(i, i % 3) for i in range(600)], "doc_id long, grade int")
    got = quality.grade_documents(docs, quality.learn_quality(docs, ratings, 3)).toPandas().set_index("doc_id")
    right = [round(got.expected_grade[i]) == i % 3 for i in range(600, 900)]
    assert np.mean(right) > 0.9 and len(got) == 901


def test_repeats_match_brute_force_also_when_groups_are_crowded(documents):
    shared, length = made_up_text(120), 400
    texts = [made_up_text(100) + shared + made_up_text(90), shared, shared, "ab" * 600, made_up_text(200) + shared[:450], "", None]
    encoded = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + length] for t in encoded for k in range(len(t) - length + 1))
    for limit in (4096, 1):
        got = {r.doc_id: r for r in remove_repeats(documents([(i, t, "s") for i, t in enumerate(texts)]), length,
                                                   group_spans=limit).collect()}
        for i, text in enumerate(encoded):
            gone = np.zeros(len(text), dtype=bool)
            for k in range(len(text) - length + 1):
                if seen[text[k:k + length]] > 1:
                    gone[k:k + length] = True
            assert got[i].kept == np.frombuffer(text, np.uint8)[~gone].tobytes()


def vectors(spark, x, labels):
    rows = [(i, [float(v) for v in row], int(k)) for i, (row, k) in enumerate(zip(x, labels))]
    odd = [(9000, None, 1), (9001, [0.0] * x.shape[1], 1), (9002, [float("nan")] * x.shape[1], 1), (9003, [1.0], 1)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_neighbours_match_brute_force(spark):
    x = RANDOM.normal(size=(600, 16)).astype(np.float32)
    x[100:130] = x[0]
    got = nearest_neighbours(vectors(spark, x, np.ones(600)), F.expr("vec_id % 20 = 0"), k=10).toPandas()
    x, found = x.astype(float), 0
    for query, rows in got.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        found += len(set(np.lexsort([np.arange(600), -np.round(score, 9)])[:10]) & set(rows.vec_id))
    assert found >= 0.9 * 300 and not set(got.vec_id) & {9000, 9001, 9002, 9003}


def test_near_vectors_match_all_pairs(spark):
    centres = RANDOM.normal(size=(20, 32))
    x = (centres[np.arange(400) % 20] + 0.08 * RANDOM.normal(size=(400, 32))).astype(np.float32)
    x[50] = x[70]
    labels = np.arange(400) % 3
    got = near_vector_groups(vectors(spark, x, labels)).toPandas().set_index("vec_id").sort_index()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None])
    assert (got.n_links.loc[:399] == near.sum(axis=1) - 1).mean() > 0.99
    assert len(got) == 404 and got.n_links[9001] == 0 and got.kept[9001]


def test_likelihood_counts_match_and_seen_words_are_likelier(documents):
    rows = [(i, made_up_text(40), "s") for i in range(200)] + [(1000, None, "s"), (1001, "Q7#x!zw", "s"), (1002, "kato mi", "s")]
    got = score_texts(documents(rows), learned=F.col("doc_id") < 150).toPandas().set_index("doc_id")
    counts = Counter(w for i, t, _ in rows[:150] for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        words = [*(text or "").lower().split(), None]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert abs(got.base_score[i] - base) < 1e-6 and got.n_known[i] == sum(counts[w] > 0 for w in words)
    assert got.score[1001] < got.score[1002] < 0


def test_a_text_reads_alike_alone_and_among_others():
    vocabulary = Vocabulary([b"the", b"kato", b"\t,"], [b"the", b"the,"])
    texts = [b"the, kato, xyzzy the".split(), [], b"plugh... kato \xff the xyzzy, |".split()]
    together, _, _ = vocabulary.read(texts)
    cut = [*together.texts, len(together.symbols)]
    for i, words in enumerate(texts):
        alone, _, _ = vocabulary.read([words])
        assert (alone.symbols == together.symbols[cut[i]:cut[i + 1]]).all()
        for own, shared in zip(alone.contexts, together.contexts):
            assert (own == shared[cut[i]:cut[i + 1]]).all()
    assert together.symbols[:cut[1]].tolist() == [2, 4, 3, 4, RARE, 2, END]
    assert vocabulary.rest(texts[2]) == [b"plugh...", b" plugh", b" \t...", b"kato", b"\xff", b" \xff", b"xyzzy,", b" xyzzy", b"|", b" |"]


def test_a_word_that_is_its_own_piece_is_asked_for_once():
    rest = [b"plugh...", b" plugh", b" \t...", b"kato", b"\xff", b" \xff", b" \xff", b"xyzzy", b" \t,"]
    assert asked_once(rest) == [b"plugh...", b" plugh", b" \t...", b"kato", b"\n\xff", b" \xff", b"xyzzy", b" \t,"]


def test_many_short_texts_are_scored_in_little_memory():
    rng = np.random.default_rng(6)
    model = MixingModel(huffman_code(np.full(1 << 10, 5)), rng.integers(-60, 60, (2, 1 << 10)).astype(np.int8),
                        rng.random((3, GATES)))
    symbols, first = rng.integers(0, 1 << 10, 200_000), np.arange(0, 200_000, 5)
    contexts = [rng.integers(0, 1 << 32, len(symbols), dtype=np.uint32) for _ in range(2)]
    tracemalloc.start()
    try:
        got = log10_probabilities(model, Reading(symbols, contexts, first))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60e6
    last = slice(first[-1], None)
    alone = log10_probabilities(model, Reading(symbols[last], [c[last] for c in contexts], np.array([0])))
    assert abs(got[-1] - alone[0]) < 1e-4


def test_texts_are_scored_as_by_a_plain_loop_over_their_bits():
    rng = np.random.default_rng(4)
    code = huffman_code(np.array([5, 9, 1, 30, 2, 2]))
    model = MixingModel(code, rng.integers(-60, 60, (2, 1 << 10)).astype(np.int8), rng.random((3, GATES)))
    sizes = [1, STEP, 3 * STEP + 7]
    symbols = rng.integers(0, 6, sum(sizes))
    contexts = [rng.integers(0, 1 << 32, len(symbols), dtype=np.uint32) for _ in range(2)]
    first = np.cumsum(sizes) - sizes
    got = log10_probabilities(model, Reading(symbols, contexts, first), rate=0.05)
    for text, (low, size) in enumerate(zip(first, sizes)):
        weights, moves, squares, total = model.weights.copy(), np.zeros((3, GATES)), np.zeros(GATES), 0.0
        for i in range(size):
            if i % STEP == 0:
                weights = weights + moves * 0.05 / (1 + 0.05 * squares / 4)
                moves, squares = np.zeros((3, GATES)), np.zeros(GATES)
            at = slice(low + i, low + i + 1)
            turns, nodes, slots, _, _ = _bits(code, 10, symbols[at], [c[at] for c in contexts])
            for bit, (turn, node) in enumerate(zip(turns, nodes)):
                x = np.array([code.odds[node], *[t[s[bit]] for t, s in zip(model.tables, slots)]], dtype=float)
                gate = min(GATES - 1, int(np.ceil(np.log2(1 + abs(x[-1])))))
                p = 1 / (1 + np.exp(-(weights[:, gate] @ x) / 10))
                total += np.log10(p if turn else 1 - p)
                moves[:, gate] += (turn - p) * x / 10
                squares[gate] += (x ** 2).sum() / 100
        assert abs(got[text] - total) < 1e-3 * max(1, abs(total))


def test_counts_come_from_few_tasks_however_texts_are_partitioned(spark, documents):
    texts = documents([(i, made_up_text(5), "s") for i in range(400)]).select(F.col("text").cast("binary").alias("data"))
    code, reads = huffman_code(np.ones(256, dtype=np.int64)), spark.sparkContext.accumulator(0)

    def read(batch):
        reads.add(1)
        return iter([read_letters(batch)])

    one, many = (count_contexts(texts.repartition(n), read, code, 16, 3, tasks=4) for n in (1, 40))
    assert (one == many).all() and (one != 0).any()
    assert reads.value <= 1 + 4


def test_counts_of_any_size_are_packed_whole():
    counts = np.zeros(1 << 16, dtype=np.int64)
    assert (unpack_counts(pack_counts(counts)) == counts).all()
    for largest in (1, 255, 256, 70_000, 1 << 40):
        counts[largest % 1000] = largest
        assert (unpack_counts(pack_counts(counts)) == counts).all()


def test_word_counts_lower_ascii_letters_and_cut_at_ascii_white_space(spark):
    texts = ["The the\tÀ à", "", "the\u00a0end \x0b THE\r\n"]
    data = spark.createDataFrame([(t.encode(),) for t in texts], "data binary").repartition(2)
    assert {bytes(r["word"]).decode(): r["n"] for r in word_counts(data).collect()} == {
        "the": 3, "À": 1, "à": 1, "the\u00a0end": 1}


def test_mixing_beats_word_counts_on_unseen_texts(documents):
    # Made-up texts in which every word tells the next one.
    rng, words = np.random.default_rng(2), [made_up_text(1) + str(i) for i in range(50)]
    rows = []
    for i in range(400):
        at = int(rng.integers(50))
        rows.append((i, " ".join(words[(at + k * 7) % 50] for k in range(60)), "s"))
    got = score_texts(documents(rows), learned=F.col("doc_id") < 300).where("doc_id >= 300").toPandas()
    assert (got.score > 0.7 * got.base_score).all()


def test_no_texts_and_nothing_to_learn_from(documents):
    assert score_texts(documents([(1, "a", "s")]).where("false"), learned=F.lit(True)).count() == 0
    got = score_texts(documents([(1, "kato, mi", "s"), (2, None, "s")]), learned=F.lit(False)).toPandas()
    assert (got.n_known == 0).all() and (got.train_tokens == 0).all() and np.isfinite(got.score).all()
