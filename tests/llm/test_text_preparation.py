"""Text preparation operators against brute force, exact round trips and their stated edge cases.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    chunk_dedup,
    codeword_language,
    differencing,
    jobs,
    line_rules,
    merkle,
    mixture,
    neighbour_quality,
    order_minhash,
    packing,
    toxic_neighbours,
)
from quarry.llm.components import components
from quarry.llm.samples import labelled_sample

WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = "doc_id long, text string, source string, n_chars long, score string, size string"


def _text(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, repeated rows and ids, empty and long texts, and columns that clash with results."""
    base = _text(1, 200)
    texts = [
        (1, base), (2, base), (3, base.replace(" ", "  ", 3)), (4, base + " " + _text(2, 3)), (5, _text(3, 120)), (5, _text(3, 120)), (5, "other text"),
        (6, None), (7, ""), (8, " \n\t"), (9, "word"), (None, _text(4, 60)), (None, None), (10, _text(5, 9000)), (11, "x. " * 400), (12, "a | b | c | d |\n" * 9),
    ]
    rows = [(i, t, None if n % 3 == 0 else f"s{n % 3}", None, "clash", "clash") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).cache()


def _plain(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_line_counts_match_brute_force(odd):
    def count(text):
        words = re.findall(WORD, text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if seen[window] > 1:
                covered.update(range(i, i + 8))
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    for r in line_rules.clean_lines(odd).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == count(r.text)


def test_failing_lines_are_cut_and_texts_that_lose_most_are_rejected(spark):
    good = _text(6, 30) + "."
    rows = line_rules.clean_lines(_plain(spark, [good + "\nAll rights reserved.", good + "\n" + " | ".join(_text(7, 200).split())])).orderBy("doc_id").collect()
    assert rows[0].cleaned_text == good and rows[0].kept
    assert not rows[1].base_failed and not rows[1].kept


def test_near_duplicates_match_all_pairs(spark, odd):
    draw, texts = random.Random(8), []
    for group in range(12):
        words = _text(100 + group, 150).split()
        for _ in range(6):
            copy = list(words)
            for place in draw.sample(range(150), draw.choice([0, 1, 2, 3, 9])):
                copy[place] = f"new{draw.random()}"
            texts.append(" ".join(copy))

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(_plain(spark, texts)).collect()}
    assert found == {i: root(i) for i in range(len(texts))}

    kept = order_minhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect() if r.text and r.text.strip()) == [0, 1, 5, 5, 9, 10, 11, 12]
    assert kept.filter("text is null or trim(text) in ('', '\n\t')").count() == 4
    assert order_minhash.near_duplicate_classes(odd.limit(0)).count() == 0


def test_short_near_duplicates_match_brute_force(spark):
    texts = []
    for words in range(8, 31):
        base = _text(1000 + words, words).split()
        texts += [" ".join(x) for x in (base, [*base[:-1], "changed"], [*base, "added"], ["new", "start", *base[2:]])]
    texts += [" ".join([*_text(2000, 14).split(), f"number{i}", *["more", "words"][: i % 3]]) for i in range(40)]

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = [shingles(t) for t in texts]
    alike = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    least = list(range(len(texts)))
    for _ in texts:
        for i, j in alike:
            least[i] = least[j] = min(least[i], least[j])
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(_plain(spark, texts)).collect()}
    assert found == dict(enumerate(least))


def test_components_of_a_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in components(links).collect()} == {0}


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_every_piece_once_without_gaps(seed):
    draw = random.Random(seed)
    counts = Counter(min(100, int(draw.expovariate(1 / draw.choice([10, 60]))) + 1) for _ in range(3000))
    plan = packing.Plan(dict(counts), 100)
    sequences = {}
    for length in counts:
        runs = sorted(r[1:] for r in plan.runs if r[0] == length)
        for number in range(counts[length]):
            start, first, each, offset = max(r for r in runs if r[0] <= number)
            sequence, place = divmod(number - start, each)
            sequences.setdefault(first + sequence, []).append((offset + place * length, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= 1.02 * sum(k * n for k, n in counts.items()) / 100 + 1 + sum(n for k, n in counts.items() if k > 50) * 0.02


def test_token_pieces_equal_whole_text_encoding(spark, odd):
    from tokenizers import Tokenizer

    path = jobs.default_tokenizer()
    plain = Tokenizer.from_file(path)
    texts = ["It's  don't!! ÀÉ ß, ΑΣ Σ. 1,234 a_b x́  y\x1cz <|endoftext|> END.", "", None, _text(9, 3000)]
    found = {(r.doc_id, r.piece): r for r in packing.pack(_plain(spark, texts), path, 512).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = np.array(ids[start : start + 512], "<u4")
            got = found.pop((i, piece))
            assert (got.start, got.length, got.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not found
    assert packing.pack(odd, path).groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").count() == 0
    assert packing.pack(odd.limit(0), path).count() == 0


def test_fingerprints_show_equality_and_locate_edits(spark, odd):
    texts = ["one\ntwo\n\nthree\nfour\n\nfive", "one\ntwo\n\nthree\nFOUR\n\nfive", "one\ntwo\n\nthree\nfour\n\nfive"]
    prints = [r[0] for r in _plain(spark, texts).orderBy("doc_id").select(merkle.fingerprint(F.col("text"))).collect()]
    assert prints[0] == prints[2] != prints[1]
    row = spark.createDataFrame([prints[:2]], "a string, b string").select(merkle.changed_sections(F.col("a"), F.col("b")), merkle.likeness(F.col("a"), F.col("b"))).first()
    assert row[0] == [1] and 0 < row[1] < 1
    made = merkle.edited_fingerprints(odd)
    assert made.count() == odd.count() and made.filter("near_edited is null or near_next is null").count() == 0


def test_fingerprints_resist_insertions(spark):
    texts = [_text(seed, 300) for seed in range(20)]
    changed = [(t, t[:at] + new + t[at:]) for t in texts for at, new in [(0, "x"), (len(t) // 3, "q"), (len(t) // 2, " "), (len(t), "y"), (700, "two words ")]]
    near = spark.createDataFrame(changed, "a string, b string").select(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))))
    assert all(0.9 < r[0] < 1 for r in near.collect())
    others = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
    assert others.select(F.max(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))))).first()[0] < 0.1


def test_edited_texts_equal_those_built_one_by_one(spark):
    texts = ["", None, "é" * 9, "ab", _text(1, 40), "x\n\ny" * 9, _text(2, 3), _text(1, 40), "\U0001f600 smile" * 4]
    got = {r.doc_id: r for r in merkle.edited_fingerprints(_plain(spark, texts)).collect()}
    known = [t or "" for t in texts]
    for i, text in enumerate(known):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + known[(i + 1) % len(known)][:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)
        assert [got[i].fingerprint == got[j].fingerprint for j in range(len(known))] == [text == other for other in known]


@pytest.mark.parametrize("rows, parts", [(9, 2), (8, 3), (12, 2)])
def test_differencing_comes_near_the_best_partition(rows, parts):
    for seed in range(10):
        sizes = np.random.default_rng(seed).integers(1, 100, rows)
        alone = np.zeros((rows, parts), np.int64)
        alone[:, 0] = sizes
        placed = np.bincount(differencing.combine(alone)[:, 0], sizes, parts)
        best = min(max(np.bincount(of, sizes, parts)) for of in itertools.product(range(parts), repeat=rows))
        assert placed.sum() == sizes.sum() and placed.max() <= best * 1.2


def test_shards_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(differencing, "BLOCK_ROWS", 50)
    rows = differencing.balanced_shards(_plain(spark, [_text(i, 5 + i % 90) for i in range(600)]), 8).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(rows) == 600 and len(loads) == 8 and loads.max() - loads.min() <= 0.01 * loads.mean()


def test_shards_are_even_and_keep_equal_texts_together(spark, odd):
    texts = [_text(i // 2, 5 + i % 90) for i in range(600)]
    rows = differencing.balanced_shards(_plain(spark, texts), 8).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 8
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in rows.groupby("shard"))
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert differencing.balanced_shards(odd, 8).count() == odd.count()


def test_mix_meets_targets_and_never_doubles_more(spark, odd):
    targets = mixture.source_targets({"a": 100, "b": 1000, None: 50}, [3.0, 1.0, 2.0], 1.5, 2.0)
    assert targets == pytest.approx({"a": 200, "b": 1425, None: 100})
    rows = mixture.mix_sources(odd, [3.0, 1.0, 2.0]).toPandas()
    assert len(rows) == odd.count() and (rows.taken <= 2 * rows["size"]).all()
    assert sum(abs(part.taken.sum() - part.target.iloc[0]) for _, part in rows.groupby("target")) < 5
    mixed = mixture.mixed_documents(odd, [3.0, 1.0, 2.0])
    assert mixed.columns == odd.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] == rows.taken.sum()


def test_mix_prefers_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    mixes = [jobs.source_mix(spark, folder), mixture.mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), jobs.SOURCE_WEIGHTS)]
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").dropna()
    gaps = []
    for mix in mixes:
        times = mix.filter("size > 0 and target < 2 * source_size").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("taken") / F.col("size")))
        times = dict(times.collect())
        gaps.append(times[1] - times[0])
    assert gaps[0] > 0.2 + max(gaps[1], 0), gaps


def test_repeated_passages_survive_insertions_and_keep_their_first_place(spark, odd):
    passage = _text(50, 60)
    texts = [_text(51, 80), _text(52, 17) + " " + passage + " " + _text(53, 40), "new start " + passage + " " + _text(54, 33), _text(55, 90)]
    found = chunk_dedup.repeated_passages(_plain(spark, texts)).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(2, 1)]
    assert texts[2][found[0].start : found[0].end] in passage
    cut = {r.doc_id: r.text for r in chunk_dedup.drop_repeated_passages(_plain(spark, texts)).collect()}
    assert [cut[i] == texts[i] for i in range(4)] == [True, True, False, True] and len(cut[2].split()) < 75
    assert chunk_dedup.drop_repeated_passages(odd).count() == odd.count()


def test_block_max_index_equals_full_scan():
    random_ = np.random.default_rng(3)
    full = random_.random((500, 30)) * (random_.random((500, 30)) < 0.2)
    example, term = np.nonzero(full)
    index = toxic_neighbours.BlockMaxIndex.build(example, term, full[example, term], 30)
    for _ in range(20):
        terms = random_.choice(30, 4, replace=False)
        weights = random_.random(4)
        other = random_.choice(30, 9, replace=False)
        text, term = np.repeat([0, 2], [4, 9]), np.r_[terms, other]  # the text between has no terms
        near, cosine = index.nearest(3, text, term, np.r_[weights, np.ones(9)])
        assert np.allclose(cosine[0], np.sort(full[:, terms] @ weights)[::-1][:15])
        assert np.allclose(cosine[2], np.sort(full[:, other].sum(axis=1))[::-1][:15]) and not cosine[1].any()
        assert np.allclose(cosine[2], full[near[2]][:, other].sum(axis=1))


def test_sample_takes_the_lowest_hashes_of_each_label(spark):
    labels = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("label"))
    docs = labels.select("doc_id", F.lit("a").alias("text"))
    found = {(r.label, r.doc_id): r.share for r in labelled_sample(docs, labels, 80).collect()}
    hashed = sorted(labels.select(F.xxhash64("doc_id").alias("hash"), "label", "doc_id").collect())
    common = [r.doc_id for r in hashed if r.label == "common"]
    assert {i for label, i in found if label == "common"} == set(common[:80])
    assert {i for label, i in found if label == "rare"} == set(range(0, 6000, 100))
    assert found["common", common[0]] == 5940 / 80 and found["rare", 0] == 1


def test_models_score_odd_rows(spark, odd):
    sample = spark.createDataFrame([(i, i % 2, 1.0, f"{_text(i, 20)} " + "vile " * (i % 2)) for i in range(60)], "doc_id long, label int, share double, text string")
    model = toxic_neighbours.fit_toxicity(odd, sample)
    scored = toxic_neighbours.score_toxicity(odd, model)
    assert scored.count() == odd.count() and scored.filter("score < 0.5").count() == odd.count()
    known = {word for row in sample.collect() for word in row.text.split()}
    assert all(bool(row.evidence) == bool(known & set((row.text or "").split())) for row in scored.collect())
    assert toxic_neighbours.score_toxicity(sample.filter("label = 1"), model).filter("score > 0.9").count() == 30
    assert neighbour_quality.score_quality(odd, neighbour_quality.fit_neighbours(sample)).filter("score between 0 and 1").count() == odd.count()
    languages = codeword_language.fit_languages(sample.withColumn("label", F.col("label").cast("string")))
    assert codeword_language.identify_language(odd, languages).filter("lang_pred = 'und'").count() == 4


def test_toxic_terms_are_known_in_capitals(spark):
    words = ["vile", "scheußlich", "dégoûtant"]
    sample = [(i, i % 2, 1.0, f"{_text(i, 20)} " + f"{words[i // 2 % 3]} " * (i % 2)) for i in range(240)]
    sample = spark.createDataFrame(sample, "doc_id long, label int, share double, text string")
    model = toxic_neighbours.fit_toxicity(sample, sample)
    scored = toxic_neighbours.score_toxicity(_plain(spark, ["VILE VILE", "SCHEUSSLICH", "DÉGOÛTANT"]), model)
    assert scored.filter("score > 0.9").count() == 3


def test_toxic_terms_of_few_examples_count(spark):
    common = [(i, i % 2, 1.0, f"{_text(i, 20)} " + "vile " * (i % 2)) for i in range(600)]
    rare = [(1000 + i, 1, 1.0, f"{_text(1000 + i, 5)} " + "gemein " * 3) for i in range(3)]
    sample = spark.createDataFrame(common + rare, "doc_id long, label int, share double, text string")
    model = toxic_neighbours.fit_toxicity(sample, sample)
    found = toxic_neighbours.score_toxicity(_plain(spark, ["gemein gemein"]), model).first()
    assert found.score > 0.9 and set(found.evidence) == {1000, 1001, 1002}


def test_toxic_texts_are_found_and_scores_are_rates(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = jobs.document_toxicity(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    toxic = judged[judged.toxic == 1]
    assert (toxic.predicted == 1).mean() >= 0.8 and (judged[judged.toxic == 0].predicted == 1).mean() < 0.01
    assert judged.score.mean() == pytest.approx(judged.toxic.mean(), abs=0.05)
    assert all(len(evidence) for evidence in toxic.evidence)


def test_stages_keep_columns_of_any_name(spark):
    names = ["_id", "_digest", "_copy", "_same", "_words", "row", "id", "copy", "hash", "cuts", "digest", "size", "taken"]
    base = _text(70, 60)
    texts = [(1, base), (2, base), (3, _text(71, 40) + " " + base), (4, _text(72, 80)), (5, None)]
    docs = spark.createDataFrame([(i, t, "s", 9, *[f"{n} {i}" for n in names]) for i, t in texts], ["doc_id", "text", "source", "n_chars", *names])
    for stage in (order_minhash.drop_near_duplicates, chunk_dedup.drop_repeated_passages, lambda d: mixture.mixed_documents(d, [1.0])):
        rows = stage(docs).collect()
        assert len(rows) >= 4 and rows[0].__fields__ == docs.columns
        assert all(row[name] == f"{name} {row.doc_id}" for row in rows for name in names)


def test_empty_tables_give_empty_results(spark, data_root, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.document_quality, jobs.document_language, jobs.document_toxicity, jobs.source_mix, jobs.near_duplicates, jobs.document_fingerprints):
        assert job(spark, str(tmp_path)).count() == 0


def test_texts_without_a_word_get_the_usual_quality(spark):
    sample = [(i, int(i % 4 > 0), 1.0, _text(i, 20) + (" | | |" if i % 4 == 0 else ".")) for i in range(60)]
    model = neighbour_quality.fit_neighbours(spark.createDataFrame(sample, "doc_id long, label int, share double, text string"))
    texts = ["", None, " \n ", "spam spam", "spam", "spam spam", "other", "spam spam"]
    scores = [r.score for r in neighbour_quality.score_quality(_plain(spark, texts).coalesce(1), model).sort("doc_id").collect()]
    assert scores[:3] == [pytest.approx(0.75)] * 3
    assert scores[3] == scores[5] == scores[7]
    with pytest.raises(ValueError, match="no labelled document"):
        neighbour_quality.score_quality(_plain(spark, texts), None)


@pytest.mark.parametrize("job, truth, least", [(jobs.document_quality, "quality", 0.95), (jobs.document_toxicity, "toxic", 0.9)])
def test_held_out_labels(spark, data_root, job, truth, least):
    folder = f"{data_root}/sf0.1"
    judged = job(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert judged.select(F.avg((F.col("predicted") == F.col(truth)).cast("int"))).first()[0] > least


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("lang is not null").select("doc_id", "lang")
    judged = jobs.document_language(spark, folder).filter("held_out").join(docs, "doc_id")
    assert judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
