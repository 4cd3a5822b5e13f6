"""Word search, hash-tree manifest and personal data against plain versions, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re
import string
import zlib

import numpy as np
import pytest

from plyscrub.llm import lexical_search, merkle_manifest, private_data

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Nulls, blanks, repeated rows and ids, and a very long text."""
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "The", "über", "a1", "x"] + [f"w{int(rng.expovariate(0.02))}"] * 9)
    text = lambda n: rng.choice(["", "- "]) + rng.choice([" ", "-", ", "]).join(word() for _ in range(n))
    rows = [(k, text(rng.randint(1, 90)), f"s{k % 7 % 4}", "en", 3) for k in range(900)]
    rows += [(1000, None, "s1", None, None), (1001, "", None, "en", 0), (1002, " \n?!", None, "", 4), (1003, "the" * 90_000, "é", "x", 1),
             (1004, text(20_000), "Z", "de", 2), (1005, "the THE the", "s1", "en", 11), (1005, "the THE the", "s1", "en", 11)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").repartition(3).cache()


def search_by_loop(rows, query, k):
    texts = [(i, collections.Counter(TERM.findall((t or "").translate(LOWER)))) for i, t, *_ in rows]
    texts = [(i, c, sum(c.values())) for i, c in texts if c]
    total = sum(n for *_, n in texts)
    score = [0] * len(texts)
    for term in set(TERM.findall(query.translate(LOWER))):
        df = sum(term in c for _, c, _ in texts)
        weight = math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * df + 1)))
        for n, (_, c, size) in enumerate(texts):
            if c[term]:
                score[n] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * (50 + 50 * size * len(texts) // total)))
    best = sorted((-s, i) for s, (i, *_) in zip(score, texts) if s > 0)[:k]
    return [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


@pytest.mark.parametrize("shard_bytes", [20_000, 1 << 30])
def test_search_finds_the_best_of_all_documents(spark, docs, rows, shard_bytes):
    texts = {1: "The über w1 w2 w3 w90", 2: rows[5][1] * 2, 3: "the", 4: "nowhere", 5: None, 6: "w150 w160 w170 w180 x", 7: rows[-3][1][:3000]}
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    index = lexical_search.index_documents(docs, shard_bytes).cache()
    for k in (7, 50):
        found = collections.defaultdict(list)
        for r in lexical_search.search(index, items, k).orderBy("item_id", "rank").collect():
            found[r.item_id].append((r["rank"], r.doc_id, r.score))
        assert found == {i: best for i, t in texts.items() if (best := search_by_loop(rows, t or "", k))}
    assert lexical_search.search(index, items.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.index_documents(docs.limit(0)), items).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_by_loop(leaves):
    """Root of a hash tree, and the siblings of each leaf on the way up."""
    ways, level, over = [""] * len(leaves), list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for k, at in enumerate(over):
            run = at // 16 * 16
            ways[k] += "".join(level[run:at] + level[at + 1:run + 16])
        level = [sha("".join(level[k:k + 16])) for k in range(0, len(level), 16)]
        over = [at // 16 for at in over]
    return level[0], ways


def test_manifest(spark):
    sizes = {None: 1, "": 2, "b": 17, "a": 4100, "é": 16, "Z": 300}
    rows = [(k * 3 % 9973, s, sha(f"{s}{k}")) for s, n in sizes.items() for k in range(n)] + [(5, "b", sha("again"))] * 2
    leaves = spark.createDataFrame([(*r, sha("changed") if r[0] % 5 == 1 else r[2]) for r in rows], "doc_id long, source string, leaf string, found string")
    got = collections.Counter(tuple(r) for r in merkle_manifest.check_documents(leaves.repartition(5)).drop("folded_root").collect())
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((i, leaf) for i, source, leaf in rows if source == s) for s in order}
    built = {s: tree_by_loop([leaf for _, leaf in t]) for s, t in trees.items()}
    root, above = tree_by_loop([built[s][0] for s in order])
    want = collections.Counter((i, leaf, built[s][0], root, sha(way + up), i % 5 != 1)
                               for s, up in zip(order, above) for (i, leaf), way in zip(trees[s], built[s][1]))
    assert got == want


def test_manifest_of_documents(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = merkle_manifest.manifest_report(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and len({r.root for r in got}) == 1
    leaf = lambda *values: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    want = {i: (leaf(i, source, lang, n, text), zlib.crc32(str(i).encode()) % 5 == 0 and text is not None and text != text.translate(LOWER))
            for i, text, source, lang, n in rows}
    assert {r.doc_id: (r.leaf, not r.verified) for r in got} == want
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert merkle_manifest.check_documents(docs.limit(0).selectExpr("doc_id", "source", "text leaf", "text found")).count() == 0


def test_stored_subtree_fills_its_places():
    for levels in (1, 2, 3, 4):
        places = [merkle_manifest.address(d, np.arange(16 ** d), levels) for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(merkle_manifest.size(levels)))


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def certain_by_pattern(text):
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            odd, even = digits[-1::-2], digits[-2::-2]
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 16 <= len(digits) <= 19 and (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0,
                "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_certain_kinds_equal_their_patterns():
    """Random strings of the characters that matter, made up for the test."""
    rng = random.Random(5)
    for alphabet in ("a@.b_", "a@.-1", "0129.", "012 -5", "+12 ().-", "a@.1+ -é9"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
            assert [s[:3] for s in private_data.private_spans(text) if s[0] in BASE] == list(certain_by_pattern(text)), text


def test_private_data_with_context():
    """All numbers are published test numbers or made up."""
    found = lambda text: [(kind, text[a:b]) for kind, a, b, _ in private_data.private_spans(text)]
    assert found("Konto DE89 3704 0044 0532 0130 00 BIC X") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found("DE88 3704 0044 0532 0130 00") == []
    assert found("amex card 378282246310005.") == [("short_card", "378282246310005")]
    assert found("part 378282246310005") == []
    assert found("Tel: 555 123 4567, and in the second week of this year order 555 123 4568") == [("local_phone", "555 123 4567")]
    assert found("call +1 (555) 123-4567") == [("phone", "+1 (555) 123-4567")]
    assert found("ssn 123-45-6789") == [("tax_number", "123-45-6789")]


def test_private_data_of_odd_rows(spark, rows, docs):
    texts = ["1" * 300_000, "a" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000, "AB12" * 50_000, None, ""]
    odd = spark.createDataFrame(list(enumerate(texts)), "private long, text string")
    assert private_data.with_private_data(odd).where("size(private) > 0").count() == 1
    assert private_data.with_private_data(docs).count() == len(rows)
    assert private_data.with_private_data(docs.limit(0)).count() == 0


def test_private_data_report(spark, tmp_path):
    texts = {1: "a@b.c 1.2.3.4 x@y.z", 2: None, 3: "é +1 (555) 123-4567, bank DE89 3704 0044 0532 0130 00"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    certain = {1: "email:0:5,email:14:19,ip:6:13", 2: "", 3: "phone:2:19"}
    assert {tuple(r) for r in private_data.private_data_report(spark, str(tmp_path)).collect()} == {
        (1, 2, 1, 0, 0, sha(certain[1]), certain[1]), (2, 0, 0, 0, 0, sha(""), ""),
        (3, 0, 0, 0, 1, sha(certain[3]), certain[3] + ",iban:26:53")}
