"""Each operator against a plain version of itself, on small and odd rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plyscrub.llm import (decontamination, language_id, mixing, near_duplicates, private_data, repeated_passages, sharding,
                          text_likelihood, token_counts, toxicity, vector_search)
from plyscrub.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard string")


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated rows and ids, a very long text and a column whose name an operator uses."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["th", "er", "on", "é", "ß", "an", "Ti"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    base = text(80)
    rows = [(k, text(rng.randint(1, 60)), f"s{k % 3}", "en", "x") for k in range(40)]
    rows += [(50, base, "s0", "en", "x"), (51, base, "s1", None, None), (52, base + " end", None, "en", "x"),
             (53, None, "s1", "en", "x"), (54, "", None, None, "x"), (55, " \t\n", "s1", "en", "x"), (56, "a", "s2", "en", "x"),
             (57, text(30_000), "s2", "en", "x"), (None, base, "s0", "en", "x"), (58, base, "s0", "en", "x"), (58, base, "s0", "en", "x")]
    return documents(spark, rows).cache()


def repeats_by_loop(rows, length):
    count = collections.Counter(b[p:p + length] for b in rows for p in range(len(b) - length + 1))
    for b in rows:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if count[b[p:p + length]] > 1:
                gone[p:p + length] = True
        yield bytes(np.frombuffer(b, np.uint8)[~gone])


@pytest.mark.parametrize("length", [1, 7, 20])
def test_repeated_passages(spark, length):
    rng = random.Random(length)
    texts = [rng.choice(["ab" * rng.randint(0, 30), "a" * rng.randint(0, 50), None, "é" * rng.randint(0, 9),
                         "".join(rng.choice("ab") for _ in range(rng.randint(0, 60)))]) for _ in range(50)]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length)
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == dict(enumerate(repeats_by_loop([(t or "").encode() for t in texts], length)))


def test_repeated_passages_of_odd_rows(odd):
    rows = repeated_passages.remove_repeated_passages(odd).collect()
    assert len(rows) == odd.count()
    assert all(not r.kept for r in rows if r.doc_id in (50, 51, 58, 53, 54, None))


def classes_by_loop(texts, similarity=0.8):
    sets = []
    for t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    linked = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= similarity * len(a | b)] for i, a in enumerate(sets)]
    return [len(x) for x in linked]


def test_near_duplicates(odd):
    rows = near_duplicates.near_duplicates(odd).collect()
    texts = odd.select("doc_id", "text").collect()
    want = collections.Counter(zip([r.doc_id for r in texts], classes_by_loop([r.text for r in texts])))
    assert collections.Counter((r.doc_id, r.n_links) for r in rows) == want
    assert {r.class_id for r in rows if r.doc_id in (50, 51, 52, 58, None)} == {50}
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.where("text like '% % % %'").groupBy("text").count().where("count > 1").count() == 0


def test_large_group_of_different_near_copies(spark):
    """More members than fit in one block, each with words of its own."""
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(base + [f"own{k}"])) for k in range(600)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 599)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert {tuple(r) for r in components(edges).collect()} == {(k, 0) for k in range(1, 200)}


def test_token_counts_equal_the_library(odd):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counter = token_counts.TokenCounter(open(path, encoding="utf-8").read())
    rng = random.Random(1)
    parts = ["'s", "'re", "'", " ", "  ", "\n", " ", "a", "ll", "é", "中", "42", "!", "<|endoftext|>", "<|endof", "text|>", "😀", " the"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)] + ["a" * 3000, " " * 500]
    import pyarrow as pa
    from plyscrub.llm.buffers import text_slices
    got = [n for _, data, offsets in text_slices(pa.RecordBatch.from_pydict({"text": texts})) for n in counter.counts(data, offsets)]
    assert got == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    for r in token_counts.with_token_counts(odd, path).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_language(spark, data_dir, odd):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).withColumn("held_out", language_id.held_out(4))
    profiles = language_id.language_profiles(docs.where("not held_out"))
    judged = language_id.with_language(docs.where("held_out"), profiles)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    rows = language_id.with_language(odd, profiles).where("doc_id in (53, 54, 55)").collect()
    assert {(r.lang_pred, r.lang_score) for r in rows} == {("und", 0.0)}
    assert language_id.with_language(odd, {}).where("lang_pred <> 'und'").count() == 0


def test_likelihood(spark, odd):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    training = odd.where("doc_id % 2 = 0")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    tokens = lambda t: WORD.findall((t or "").translate(lower)) + [None]
    count = collections.Counter(w for r in training.collect() for w in tokens(r.text))
    total = sum(count.values())
    for r in text_likelihood.text_likelihoods(odd.select("doc_id", "text", F.col("text").alias("own")), training, model).collect():
        words = tokens(r.own)
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0


def test_lattice_sums_over_all_segmentations():
    pieces, log_p = [b"a", b"b", b"ab", b"aba"], np.log([0.4, 0.3, 0.2, 0.1])
    lattice = text_likelihood.Lattice(pieces, log_p)
    text = np.frombuffer(b"abaab", np.uint8)
    p = dict(zip(pieces, np.exp(log_p)))
    ways = lambda t: 1.0 if not t else sum(p[x] * ways(t[len(x):]) for x in pieces if t.startswith(x))
    start, stop = np.array([0, 3]), np.array([3, 5])
    assert np.allclose(np.exp(lattice.word_log_p(text, start, stop)), [ways(b"aba"), ways(b"ab")])
    uses = lattice.expected(text, start, stop, np.array([1, 1]))
    assert math.isclose(uses @ [1, 1, 2, 3], 5)


def test_score_equals_listing_every_path(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    pieces, prior = text_likelihood.read_pieces(model)
    training, texts = ["the cat the end", "The é cat", None, "a the"], ["the catz", "é", "", None, "Zq a a"]
    spellings = lambda t: [()] if not t else [(t[:n], *rest) for n in range(1, len(t) + 1) if t[:n] in prior_of for rest in spellings(t[n:])]
    tokens = lambda t: [b" " + w.encode() for w in (t or "").lower().split()] + [b""]
    prior_of = dict(zip(pieces, np.exp(prior)))
    count = collections.Counter(w for t in training for w in tokens(t))
    uses = dict.fromkeys(pieces, 0.01)
    for word in filter(None, count):
        weight = {way: math.prod(map(prior_of.get, way)) for way in spellings(word)}
        for way, w in weight.items():
            for piece in way:
                uses[piece] += w / sum(weight.values())
    all_uses, steps, by_count = sum(uses.values()), sum(count.values()) + 1, collections.Counter(count.values())
    discount = (by_count[1] + 1) / (by_count[1] + 2 * by_count[2] + 2)
    switch = (discount * (len(count) - 1) + 0.5) / steps
    p = lambda w: (max(0, count[w] - discount) / steps + switch * sum(math.prod(uses[x] / all_uses for x in way) for way in spellings(w))
                   if w else (count[w] + 0.5) / steps)
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "id int, text string")
    for frequent in (text_likelihood.FREQUENT, 1):  # the counts of all other words come by a join
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(text_likelihood, "FREQUENT", frequent)
            got = {r.id: r.score for r in text_likelihood.text_likelihoods(frame(texts), frame(training), model).collect()}
        assert got == pytest.approx({k: sum(math.log10(p(w)) for w in tokens(t)) for k, t in enumerate(texts)}, rel=1e-9)


def test_likelihood_without_training(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "id int, text string")
    rows = {r.id: r for r in text_likelihood.text_likelihoods(docs, docs.limit(0), model).collect()}
    assert [rows[k].n_tokens for k in (1, 2)] == [3, 1] and all(r.n_known == r.train_tokens == 0 for r in rows.values())
    assert -math.inf < rows[1].score < rows[2].score < 0
    assert text_likelihood.text_likelihoods(docs.limit(0), docs, model).count() == 0


def test_prior_of_merged_and_unigram_vocabularies():
    merged, unigram = text_likelihood.log_prior(np.array([0.0, -1, -5])), text_likelihood.log_prior(np.log([0.2, 0.1, 0.1]))
    assert np.allclose(np.exp(unigram), [0.5, 0.25, 0.25])
    assert math.isclose(np.exp(merged).sum(), 1) and (np.diff(merged) < 0).all()


def test_leaks_in_any_order(spark, odd):
    item = "One two three four five six seven. Alpha beta gamma delta epsilon zeta eta."
    turned = "alpha beta gamma delta epsilon zeta eta, one two three four five six seven"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "After ALL!"), (4, ""), (5, "after")], "item_id long, text string")
    docs = documents(spark, [(1, "before " + turned + " after", "s", "en", "x"), (2, "one two three four five six", "s", "en", "x"),
                             (3, None, None, None, None), (4, "it was after all", "s", "en", "x"), (5, "all", "s", "en", "x")])
    found = {r.doc_id: sorted((x.item_id, x.coverage) for x in r.leaks) for r in decontamination.with_leaks(docs, benchmark).collect()}
    assert found == {1: [(1, 1.0), (5, 1.0)], 2: [], 3: [], 4: [(3, 1.0), (5, 1.0)], 5: []}
    assert decontamination.with_leaks(odd, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_mix_meets_its_targets(odd):
    sized = odd.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    assert [r.size for r in sized.collect()] == [len(WORD.findall(r.text or "")) for r in odd.collect()]
    rows = mixing.mix_sources(sized).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and all(0 <= t <= 1 for t in r.positions)
    assert len(rows) == odd.count() and all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-6
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and mixed.count() > 0
    assert mixing.mixed_documents(odd.limit(0)).count() == 0


def test_shards_are_even_and_stable(odd):
    names = [f"n{k}" for k in range(10)]
    full = sharding.fill_slots(dict.fromkeys(names, 1.0))
    assert np.ptp(np.bincount(full)) <= 1
    less = sharding.fill_slots(dict.fromkeys(names[:-1], 1.0))
    assert ((full != less) & (full != 9)).mean() < 0.1
    assert np.isclose((sharding.fill_slots({"a": 3.0, "b": 1.0}) == 0).mean(), 0.75, atol=0.01)
    placed = sharding.with_shard(odd)
    assert placed.count() == odd.count() and placed.where("shard is null").count() == 0
    with pytest.raises(ValueError):
        sharding.fill_slots({"a": 1.0}, 100)


def test_toxic_texts_held_out(spark, data_dir, odd):
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    grader = toxicity.train_grader(docs, labels.where("doc_id % 4 <> 0"))
    held = toxicity.with_severity(docs, grader).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([r.toxic == (r.grade == 1) for r in held]) > 0.93
    assert toxicity.with_severity(odd, grader).where("doc_id in (53, 54) and severity > 0").count() == 0
    none = toxicity.train_grader(docs, labels.limit(0))
    assert toxicity.with_severity(odd, none).where("toxic").count() == 0


def test_thresholds_stay_in_order():
    rng = np.random.default_rng(1)
    grade = rng.integers(0, 4, 400)
    row, column = np.arange(400), grade  # one feature for each grade
    weights, thresholds = toxicity.fit(row, column, grade, 4)
    assert (np.diff(thresholds) > 0).all() and (np.diff(weights) > 0).all()


def test_top_products(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, [float(x) for x in rng.normal(size=40).round(1)]) for k in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [1.0, None]), (303, [float("nan")]), (304, [float("inf")]), (305, [2.0]), (None, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = vector_search.top_products(df, df.where("vec_id % 20 = 0"), k=7, scale=64).collect()
    use = {k: np.floor(64 * np.pad(np.array(v, np.float32).astype(float), (0, 40 - len(v)))) for k, v in vectors
           if k is not None and v is not None and None not in v and np.isfinite(v).all()}
    want = {(q, n + 1, k, int(-s)) for q in use if q % 20 == 0
            for n, (s, k) in enumerate(sorted((-(use[q] @ v), k) for k, v in use.items() if k != q)[:7])}
    assert {tuple(r) for r in got} == want


def test_pipeline_on_odd_rows(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "odd")
    docs = corpus_pipeline.run(spark, folder)
    assert docs.count() > 0 and {"shard", "position"} <= set(docs.columns)
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, nothing, folder)
        assert nothing.count() == 0


def test_documents_keep_columns_with_any_name(spark):
    """Names that the operators use for columns of their own must not touch those of the input."""
    names = ("_slot slot _key key _position _positions positions _text_key text_key _lower lower _row row rare more doc "
             "size of_key of_source member copies word times").split()
    docs = spark.createDataFrame([(k, f"text number {k} has its own words w{k} v{k}", "s", *(f"{n}{k}" for n in names)) for k in range(12)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    want = {tuple(r) for r in docs.collect()}
    benchmark = spark.createDataFrame([(1, "nothing of this is there")], "item_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(12)], "doc_id long, grade int")
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    scored = text_likelihood.text_likelihoods(docs.withColumn("own", F.col("text")), docs, model)
    for result in (sharding.with_shard(docs), mixing.mixed_documents(docs), mixing.with_position(docs), near_duplicates.without_near_duplicates(docs),
                   decontamination.with_leaks(docs, benchmark), toxicity.with_severity(docs, toxicity.train_grader(docs, labels)),
                   language_id.with_language(docs, {}), token_counts.with_token_counts(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json")),
                   private_data.with_private_data(docs), scored.withColumnRenamed("own", "text")):
        assert {tuple(r) for r in result.select(docs.columns).collect()} == want


def test_stored_mix_keeps_its_order(spark, tmp_path):
    docs = documents(spark, [(k, "w " * (k % 9 + 1), f"s{k % 4}", "en", "x") for k in range(3000)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = mixing.mixed_documents(docs)
        mixed.write.option("maxRecordsPerFile", 150).parquet(str(tmp_path / "mixed"))
        want = [r.doc_id for r in mixed.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    assert len(stored.inputFiles()) > 16
    assert [r.doc_id for r in mixing.with_position(stored).orderBy("position").collect()] == want


def test_repeated_passage_report(spark, tmp_path):
    """Passages just above and below 400 bytes, repeated in one text and across texts."""
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = [noise(n) for n in (330, 390, 500, 900)]
    texts = ["".join(rng.choice([noise(rng.randint(1, 300)), *shared]) for _ in range(rng.randint(0, 5))) for _ in range(40)] + [None, "", "a" * 401, "b" * 400]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(b[p:p + 400] for b in data for p in range(len(b) - 399))
    want = set()
    for k, b in enumerate(data):
        gone = np.zeros(len(b) + 2, bool)
        for p in range(len(b) - 399):
            if count[b[p:p + 400]] > 1:
                gone[p + 1:p + 401] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[1:-1]])
        want.add((k, len(b), int(gone.sum()), int((np.diff(gone.astype(int)) > 0).sum()), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.repeated_passage_report(spark, str(tmp_path)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert {tuple(r) for r in got.collect()} == want
