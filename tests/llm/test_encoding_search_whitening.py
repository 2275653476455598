"""Byte-pair encoding, ranked search and whitening against other libraries and brute force.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import byte_pairs, jobs, ranked_search, whitening

ODD_TEXTS = ["It's  we'll 1234567 ÀÉñ ß漢字 🙂‍ x́", "", None, " \n\t  ", "a" * 30_000, "=-" * 500, "<|endoftext|>", " lead\r\n\r\ntrail  ", "a", "a"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})


def test_ids_equal_those_of_merging(spark, ranks, plain):
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string, n_chars int")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text) and row.decoded == text.encode()
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abetnorsi  'sñ漢.1\n-"), max_size=80))
def test_ids_equal_those_of_merging_on_random_texts(ranks, plain, text):
    assert byte_pairs.vocabulary(ranks).encode(text).tolist() == plain.encode_ordinary(text)


def test_border_merges_in_a_small_vocabulary():
    # Ranks made up so that the longest match is often wrong.
    words = [b"a", b"b", b"c", b"ab", b"bc", b"ca", b"abc", b"bca", b"aa", b"aab", b"cab"]
    vocabulary = byte_pairs.BytePairs({w: i for i, w in enumerate(words)}, r"[a-z]+")
    plain = tiktoken.Encoding("small", pat_str=r"[a-z]+", mergeable_ranks=vocabulary.ranks | {bytes([i]): 1000 + i for i in range(256) if bytes([i]) not in words}, special_tokens={})
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices("abc", k=draw.randint(1, 14)))
        assert vocabulary.encode(text).tolist() == plain.encode_ordinary(text)


def test_digests_of_encoded_documents(spark, data_root, plain):
    folder = f"{data_root}/sf0.001"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    for row in jobs.encoded_documents(spark, folder).collect():
        ids = plain.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def _terms(text):
    small = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(small))


def _ranked(docs, queries, count):
    """Score every document for every query, in exact whole numbers."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    filled, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    impacts = defaultdict(list)
    for i, (_, found) in enumerate(counts):
        for term, times in found.items():
            spread = 10 + 90 * found.total() * filled // length
            weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held[term] + 1)))
            impacts[term].append((i, weight * (1_000_000_000 * times // (1000 * times + 8 * spread))))
    ranked = []
    for query_id, text in queries:
        scores = Counter()
        for term in set(_terms(text)):
            for i, impact in impacts[term]:
                scores[i] += impact
        best = sorted((-score, math.inf if docs[i][0] is None else docs[i][0]) for i, score in scores.items() if score > 0)[:count]
        ranked += [(query_id, rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(ranked, key=str)


@pytest.mark.parametrize("cells", [40, 1 << 24])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "SHARD_CELLS", cells * 30)
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 2)
    draw = random.Random(cells)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(400)] + ["Ünï", "ünï", "UPPER", "upper", "x-y_z"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 10, 60])))) for i in range(900)]
    docs += [(5, docs[5][1]), (None, docs[6][1]), (901, None), (902, ""), (903, "?! ."), (904, "w1 " * 20_000)]
    queries = [(i % 30, " ".join(draw.choices(words, k=draw.choice([1, 4, 25])))) for i in range(40)] + [(None, "w1 w2"), (77, None), (78, "nowhere"), (79, "W1 w1")]
    found = ranked_search.search(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int"), 7,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, queries, 7)


def test_search_over_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
    assert ranked_search.search(spark.createDataFrame([(1, "?")], docs.schema), queries).count() == 0


def test_whitened_vectors_equal_a_full_decomposition(spark):
    random_ = np.random.default_rng(5)
    vectors = (random_.standard_normal((400, 40)) * np.linspace(2, 0.1, 40)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [None, *rows[0][1][1:]], 1), (902, [math.nan, *rows[0][1][1:]], 1), (903, [math.inf, *rows[0][1][1:]], 1), (904, [], 1), (905, [1.0], 1), (None, rows[3][1], 1)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int")).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[3:4]]).astype(float)) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 8)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9) and found.identity_error.max() < 1e-9
    whole = x.astype(int)
    assert int(found[found.vec_id == 7].deviation.iloc[0]) == int(((len(x) * whole[7] - whole.sum(axis=0)) ** 2).sum())
    assert set(found.n) == {401} and np.allclose(found[found.vec_id == 0].sort_values("component").explained, values[::-1][:8] / values.sum())


def test_whitening_of_few_or_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0])], schema)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 for r in same)
    two = whitening.whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema)).filter("component = 1").collect()
    assert {round(abs(r.whitened), 9) for r in two} == {1.0} and two[0].explained == pytest.approx(1)
