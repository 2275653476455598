from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import words
from quarry.streaming import jobs
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
                                     (words.top_words, words.TOP_WORDS_SQL),
                                     (words.text_feed_summary, words.TEXT_FEED_SUMMARY_SQL)])
def test_word_counts_match_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


def test_distinct_estimate_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    row = words.distinct_word_estimate(spark, base).first()
    exact = duck(f"SELECT COUNT(DISTINCT word) AS n, COUNT(*) AS t FROM ({words._WORDS_SQL})", base).to_pylist()[0]
    assert abs(row["distinct_estimate"] - exact["n"]) <= 0.05 * exact["n"]
    assert row["word_total"] == exact["t"]


def test_split_keeps_empty_words(spark):
    # Lines made up for the test: doubled, leading and trailing spaces, an empty line.
    lines = spark.createDataFrame([(1, "a  b"), (2, " a"), (3, ""), (4, "A a.")], "line_id long, value string")
    got = {r["word"]: r["word_count"] for r in words.count_words(lines).collect()}
    assert got == {"a": 2, "": 3, "b": 1, "A": 1, "a.": 1}


def _split_feed(spark, base, folder, parts):
    """Write the text feed as ``parts`` Parquet files in line id order, one file per part."""
    lines = spark.read.parquet(f"{base}/text_lines.parquet")
    bounds = lines.approxQuantile("line_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = lines
        if edges[i] is not None:
            part = part.filter(F.col("line_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("line_id") <= edges[i + 1])
        path = f"{folder}/part-{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src_dir, dst_dir):
    import glob
    import os
    import shutil

    for f in glob.glob(os.path.join(src_dir, "*.parquet")):
        shutil.copy(f, os.path.join(dst_dir, os.path.basename(src_dir) + "-" + os.path.basename(f)))


def test_stream_word_count_survives_restart(spark, data_root, tmp_path):
    import os

    base = f"{data_root}/sf0.01"
    staged = _split_feed(spark, base, str(tmp_path / "staged"), 3)
    feed = tmp_path / "feed"
    os.makedirs(feed)
    for p in staged[:2]:
        _move_in(p, str(feed))
    loc = str(tmp_path / "wc")
    first = jobs.stream_word_count(spark, base, location=loc, source=str(feed), max_files_per_trigger=1)
    assert first.count() > 0
    _move_in(staged[2], str(feed))
    final = jobs.stream_word_count(spark, base, location=loc, source=str(feed), max_files_per_trigger=1)
    assert_same_rows(final, words.BATCH_WORD_COUNT_SQL, base)


def test_line_ingest_and_tokens_exactly_once(spark, data_root, tmp_path):
    import os

    base = f"{data_root}/odd"
    staged = _split_feed(spark, base, str(tmp_path / "staged"), 2)
    feed = tmp_path / "feed"
    os.makedirs(feed)
    _move_in(staged[0], str(feed))
    jobs.stream_line_ingest(spark, base, location=str(tmp_path / "ingest"), source=str(feed))
    jobs.stream_tokens(spark, base, location=str(tmp_path / "tokens"), source=str(feed))
    _move_in(staged[1], str(feed))
    ingested = jobs.stream_line_ingest(spark, base, location=str(tmp_path / "ingest"), source=str(feed))
    tokens = jobs.stream_tokens(spark, base, location=str(tmp_path / "tokens"), source=str(feed))
    want = duck("SELECT line_id, feed, sent_at, value FROM text_lines", base).to_pylist()
    got = [r.asDict() for r in ingested.collect()]
    assert Counter(tuple(r.values()) for r in got) == Counter(tuple(r.values()) for r in want)
    expected = Counter((r["line_id"], i, word) for r in want for i, word in enumerate(r["value"].split(" ")))
    assert Counter((r["line_id"], r["position"], r["word"]) for r in tokens.collect()) == expected


def test_stream_jobs_read_the_table_directly(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert_same_rows(jobs.stream_word_count(spark, base), words.BATCH_WORD_COUNT_SQL, base)
    assert_same_rows(jobs.stream_word_count_updates(spark, base), words.BATCH_WORD_COUNT_SQL, base)


def test_text_format_stream(spark, tmp_path):
    from quarry.streaming import lines as s

    feed = tmp_path / "text"
    feed.mkdir()
    # Lines made up for the test.
    (feed / "a.txt").write_text("to be  or\nnot to be\n\n")
    counts = s.running_word_counts(s.read_lines(spark, str(feed), fmt="text"))
    out = str(tmp_path / "out")
    s.write_complete(counts, out, str(tmp_path / "cp")).awaitTermination()
    got = {r["word"]: r["word_count"] for r in s.read_complete(spark, out).collect()}
    assert got == {"to": 2, "be": 2, "": 2, "or": 1, "not": 1}


def test_strict_day_parsing_raises(spark):
    from quarry.functions.dates import parse_day

    df = spark.createDataFrame([("2020-02-30",)], "d string")
    assert df.select(parse_day("d")).first()[0] is None
    with pytest.raises(Exception):
        df.select(parse_day("d", lenient=False)).collect()


def test_update_output_word_count_survives_restart(spark, data_root, tmp_path):
    import os

    base = f"{data_root}/odd"
    staged = _split_feed(spark, base, str(tmp_path / "staged"), 3)
    feed = tmp_path / "feed"
    os.makedirs(feed)
    _move_in(staged[0], str(feed))
    loc = str(tmp_path / "wc")
    jobs.stream_word_count(spark, base, location=loc, source=str(feed), max_files_per_trigger=1, output="update")
    for p in staged[1:]:
        _move_in(p, str(feed))
    final = jobs.stream_word_count(spark, base, location=loc, source=str(feed), max_files_per_trigger=1,
                                   output="update")
    assert_same_rows(final, words.BATCH_WORD_COUNT_SQL, base)
