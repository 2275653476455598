from collections import Counter

import pytest

from quarry.plans import cases, housing, persons
from tests.compare import assert_same_rows, duck

CASES = [
    (cases.cases_parse_dates, cases.CASES_PARSE_DATES_SQL),
    (cases.cases_latest_per_location, cases.CASES_LATEST_PER_LOCATION_SQL),
    (cases.cases_total_by_location, cases.CASES_TOTAL_BY_LOCATION_SQL),
    (cases.cases_count_by_location, cases.CASES_COUNT_BY_LOCATION_SQL),
    (cases.cases_describe, cases.CASES_DESCRIBE_SQL),
    (cases.cases_running_total, cases.CASES_RUNNING_TOTAL_SQL),
    (cases.cases_trailing_mean, cases.CASES_TRAILING_MEAN_SQL),
    (cases.covid_location_summary, cases.COVID_LOCATION_SUMMARY_SQL),
    (cases.cases_weekly_rollup, cases.CASES_WEEKLY_ROLLUP_SQL),
    (housing.housing_row_count, housing.HOUSING_ROW_COUNT_SQL),
    (housing.housing_describe, housing.HOUSING_DESCRIBE_SQL),
    (housing.housing_distinct_rooms, housing.HOUSING_DISTINCT_ROOMS_SQL),
    (housing.housing_age_sum_by_rooms, housing.HOUSING_AGE_SUM_BY_ROOMS_SQL),
    (housing.housing_null_counts, housing.HOUSING_NULL_COUNTS_SQL),
    (housing.housing_value_by_age_band, housing.HOUSING_VALUE_BY_AGE_BAND_SQL),
    (persons.persons_older_than_30, persons.PERSONS_OLDER_THAN_30_SQL),
    (persons.persons_younger_than_30, persons.PERSONS_YOUNGER_THAN_30_SQL),
    (persons.persons_names, persons.PERSONS_NAMES_SQL),
    (persons.persons_age_counts, persons.PERSONS_AGE_COUNTS_SQL),
    (persons.persons_jobs_join, persons.PERSONS_JOBS_JOIN_SQL),
    (persons.persons_age_rank, persons.PERSONS_AGE_RANK_SQL),
    (persons.persons_dropna_any, persons.PERSONS_DROPNA_ANY_SQL),
    (persons.persons_dropna_age, persons.PERSONS_DROPNA_AGE_SQL),
    (persons.persons_fillna_zero, persons.PERSONS_FILLNA_ZERO_SQL),
    (persons.persons_fillna_defaults, persons.PERSONS_FILLNA_DEFAULTS_SQL),
    (persons.persons_cache_reuse, persons.PERSONS_AS_STORED_SQL),
    (persons.persons_repartition, persons.PERSONS_AS_STORED_SQL),
    (persons.jobs_age_profile, persons.JOBS_AGE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


@pytest.mark.parametrize("job,desc", [(persons.persons_sort_by_age, False), (persons.persons_sort_by_age_desc, True)])
def test_sorted_positions(spark, data_root, job, desc):
    base = f"{data_root}/odd"
    got = job(spark, base).toArrow().to_pylist()
    ages = duck("SELECT Age FROM persons", base).column("Age").to_pylist()
    non_null = sorted(a for a in ages if a is not None)
    nulls = [None] * (len(ages) - len(non_null))
    expected_ages = (non_null[::-1] + nulls) if desc else (nulls + non_null)
    got_sorted = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in got_sorted] == list(range(1, len(ages) + 1))
    assert [r["Age"] for r in got_sorted] == expected_ages
    names = duck("SELECT Name, Age FROM persons", base).to_pylist()
    assert Counter((r["Name"], r["Age"]) for r in got) == Counter((r["Name"], r["Age"]) for r in names)


def test_repartition_gives_four_even_partitions(spark, sf001):
    df = persons.persons_repartition(spark, sf001)
    sizes = df.rdd.glom().map(len).collect()
    assert len(sizes) == 4
    assert max(sizes) - min(sizes) <= 4


def test_preview_is_sub_multiset(spark, sf001):
    got = housing.housing_preview(spark, sf001).toArrow().to_pylist()
    assert len(got) == 5
    pairs = Counter(tuple(r.values()) for r in duck("SELECT housingMedianAge, totalRooms FROM housing_blocks", sf001).to_pylist())
    for r in got:
        key = (r["housingMedianAge"], r["totalRooms"])
        assert pairs[key] > 0
        pairs[key] -= 1


def test_distinct_estimate_within_tolerance(spark, sf001):
    row = housing.housing_distinct_rooms_estimate(spark, sf001).collect()[0]
    exact = duck("SELECT COUNT(DISTINCT totalRooms) AS n, COUNT(*) AS r FROM housing_blocks", sf001).to_pylist()[0]
    assert abs(row["distinct_estimate"] - exact["n"]) <= 0.05 * exact["n"]
    assert row["row_count"] == exact["r"]


def test_block_profile_matches_exact_statistics(spark, data_root):
    base = f"{data_root}/odd"
    report = housing.housing_block_profile(spark, base).cache()
    assert report.filter("section = 'preview'").count() == 5
    assert_same_rows(report.filter("section = 'room_total'").select("totalRooms", "age_sum"), housing.HOUSING_AGE_SUM_BY_ROOMS_SQL, base)
    rows = {r["column_name"]: r for r in report.filter("section = 'column'").collect()}
    assert list(rows) == housing.HOUSING_COLUMNS
    for c in housing.HOUSING_COLUMNS:
        exact = duck(
            f"SELECT COUNT(*) AS n, COUNT({c}) AS v, COUNT(*) - COUNT({c}) AS nulls, AVG({c}) AS mean, "
            f"MIN({c}) AS lo, MAX({c}) AS hi, COUNT(DISTINCT {c}) AS d FROM housing_blocks",
            base,
        ).to_pylist()[0]
        r = rows[c]
        assert (r["row_count"], r["value_count"], r["null_count"]) == (exact["n"], exact["v"], exact["nulls"])
        assert r["mean"] == pytest.approx(exact["mean"]) and (r["min_value"], r["max_value"]) == (exact["lo"], exact["hi"])
        assert abs(r["approx_distinct"] - exact["d"]) <= 0.15 * exact["d"]


def test_sql_basics_report(spark, data_root):
    base = f"{data_root}/odd"
    rows = {r["step"]: r["value"] for r in persons.persons_sql_basics(spark, base).collect()}

    def n(sql, figure="COUNT(*)"):
        return duck(f"SELECT CAST({figure} AS BIGINT) AS n FROM ({sql})", base).to_pylist()[0]["n"]

    assert rows == {
        "older_than_30": n(persons.PERSONS_OLDER_THAN_30_SQL),
        "younger_than_30": n(persons.PERSONS_YOUNGER_THAN_30_SQL),
        "distinct_names": n(persons.PERSONS_NAMES_SQL, "COUNT(DISTINCT Name)"),
        "age_groups": n(persons.PERSONS_AGE_COUNTS_SQL),
        "job_pairs": n(persons.PERSONS_JOBS_JOIN_SQL),
        "dropna_any": n("SELECT * FROM persons WHERE Name IS NOT NULL AND Age IS NOT NULL"),
        "dropna_age": n(persons.PERSONS_DROPNA_AGE_SQL),
        "unknown_names": n(persons.PERSONS_FILLNA_DEFAULTS_SQL, "COUNT(*) FILTER (WHERE Name = 'Unknown')"),
        "zero_ages": n(persons.PERSONS_FILLNA_DEFAULTS_SQL, "COUNT(*) FILTER (WHERE Age = 0)"),
        "highest_rank": n(persons.PERSONS_AGE_RANK_SQL, "MAX(age_rank)"),
        "partitions": 4,
    }
