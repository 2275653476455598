"""Physical plans keep their scale properties: shared windows, partial top-k, pushdown, no Python."""

import contextlib
import io

import pytest

from quarry.plans import cases, housing, persons, sales, words


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _tree(text: str) -> str:
    return text.split("\n\n")[0]


def test_all_series_measures_share_one_window_and_one_exchange(spark, sf001):
    text = _tree(plan(sales.with_window_measures(sales.load_series_sales(spark, sf001))))
    assert text.count("Window (") == 1
    assert text.count("Exchange (") == 1


def test_version_resolution_aggregates_before_its_shuffle(spark, sf001):
    text = plan(sales.sales_latest_version(spark, sf001))
    assert "partial_max" in text


def test_top_k_without_a_full_sort(spark, sf001):
    for df in (sales.sales_top_products(spark, sf001), words.top_words(spark, sf001),
               cases.cases_total_by_location(spark, sf001)):
        assert "TakeOrderedAndProject" in plan(df)


def test_latest_reports_limit_each_location_before_the_shuffle(spark, sf001):
    text = plan(cases.cases_latest_per_location(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(persons.persons_older_than_30(spark, sf001))
    assert "GreaterThan(Age,30)" in text
    text = plan(sales.sales_one_store_running_total(spark, sf001))
    assert "EqualTo(store_code,ST00001)" in text
    text = plan(housing.housing_age_sum_by_rooms(spark, sf001))
    assert "ReadSchema: struct<housingMedianAge:double,totalRooms:double>" in text
