"""Stateful streams give the batch answer for every split into micro-batches and across restarts."""

import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarry.plans import sales
from quarry.streaming import jobs, sessions
from tests.compare import assert_same_rows

JOBS = [
    (jobs.stream_feed_hours, "text_lines", jobs.STREAM_FEED_HOURS_SQL),
    (jobs.stream_event_sessions, "events", jobs.STREAM_EVENT_SESSIONS_SQL),
    (sales.stream_daily_sales, "store_sales", sales.CURRENT_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, table, sql", JOBS)
def test_streams_match_sql(spark, data_root, job, table, sql, folder):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("job, table, sql", JOBS)
def test_copies_in_other_micro_batches_and_restarts(spark, data_root, tmp_path, job, table, sql):
    base = f"{data_root}/odd"
    rows = spark.read.parquet(f"{base}/{table}.parquet").toArrow().to_pylist()
    schema = spark.read.parquet(f"{base}/{table}.parquet").schema
    draw = random.Random(4)
    rows += draw.sample(rows, len(rows) // 5)
    draw.shuffle(rows)
    feed, location = f"{tmp_path}/feed", f"{tmp_path}/out"
    os.makedirs(feed)
    for part in range(4):
        spark.createDataFrame([tuple(r.values()) for r in rows[part::4]], schema).coalesce(1).write.mode("append").parquet(feed)
        if part in (1, 2):
            job(spark, base, location=location, source=feed, max_files_per_trigger=1)
    found = job(spark, base, location=location, source=feed, max_files_per_trigger=1)
    assert_same_rows(found, sql, base)
    assert_same_rows(job(spark, base, location=location, source=feed), sql, base)


@given(st.lists(st.lists(st.integers(0, 60), max_size=8), max_size=6), st.integers(1, 9))
def test_merged_sessions_do_not_depend_on_arrival(batches, gap):
    found = []
    for times in batches:
        found = sessions.merged(found, times, gap)
    assert found == sessions.merged([], [time for times in batches for time in times], gap)
    assert all(later[0] - earlier[1] >= gap for earlier, later in zip(found, found[1:], strict=False))
    assert sum(events for _, _, events in found) == sum(map(len, batches))
