"""Daily case reports per location: date cleaning, totals, recency and running measures.

Report days arrive as text. A report day is the text read as ``YYYY-MM-DD``
when it names a real calendar day; other layouts, empty text, ``n/a`` and
impossible dates give no day. Locations are compared as stored, so a trailing
space makes another location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day
from quarry.operators.profile import describe
from quarry.operators.ranking import top_k
from quarry.operators.series import Series
from quarry.operators.sql import run_sql
from quarry.session import table_path
from quarry.sources.catalog import replace_table
from quarry.sources import schemas
from quarry.sources.csv import read_csv
from quarry.sources.tables import read_table

NUMERIC_COLUMNS = ["new_cases", "new_deaths", "population"]


def load_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case reports as stored, read against their declared layout."""
    return read_table(spark, base_dir, "case_reports")


def with_report_day(cases: DataFrame) -> DataFrame:
    """Adds ``report_day``: the date text as a day, NULL when it names none."""
    return cases.withColumn("report_day", parse_day("date"))


def cases_parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case report with its report day, NULL where the text names no day."""
    return with_report_day(load_cases(spark, base_dir)).select("location", "date", "report_day", "new_cases")


def dated_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case reports whose date text names a day, with that ``report_day``."""
    return with_report_day(load_cases(spark, base_dir)).filter(F.col("report_day").isNotNull())


def cases_latest_per_location(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` latest reports of each location, newest first.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per location on each
    task before the shuffle, so a location with a huge share of the rows
    never arrives whole on one task.
    """
    w = Window.partitionBy("location").orderBy(
        F.col("report_day").desc(), F.col("new_cases").desc_nulls_last(), F.col("new_deaths").desc_nulls_last()
    )
    ranked = dated_cases(spark, base_dir).withColumn("recency", F.row_number().over(w))
    return ranked.filter(F.col("recency") <= k).select("location", "recency", "report_day", "new_cases", "new_deaths")


def cases_total_by_location(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` locations with the most reported cases; all-NULL totals sort last."""
    totals = load_cases(spark, base_dir).groupBy("location").agg(F.sum("new_cases").alias("total_new_cases"))
    order = [F.col("total_new_cases").desc_nulls_last(), F.col("location").asc()]
    return top_k(totals, k, order)


COUNT_BY_LOCATION_SPARK_SQL = """
SELECT location, COUNT(*) AS report_rows FROM case_reports GROUP BY location
"""


def cases_count_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per location, counted with SQL over a view of the reports."""
    return run_sql(spark, COUNT_BY_LOCATION_SPARK_SQL, {"case_reports": load_cases(spark, base_dir)})


def cases_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of the numeric report columns."""
    return describe(load_cases(spark, base_dir), NUMERIC_COLUMNS)


def cases_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative cases per location by report day; rows sharing a day share the total.

    Reports are first summed per location and day, so the running window
    walks one row per day; the totals then join back to every report.
    """
    rows = dated_cases(spark, base_dir).select("location", "report_day", "new_cases")
    daily = rows.groupBy("location", "report_day").agg(F.sum("new_cases").alias("day_cases"))
    running = daily.select(
        "location", "report_day",
        Series(["location"], ["report_day"]).running_sum("day_cases").alias("cumulative_cases"),
    )
    joined = rows.join(running, ["location", "report_day"])
    return joined.select("location", "report_day", "new_cases", "cumulative_cases")


def cases_trailing_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean new cases over the up to three reports just before each one in a location.

    Reports are ordered by day, then new cases and new deaths (NULLs first). A
    location has about one report per day, so its series stays short.
    """
    order = [F.col("report_day").asc(), F.col("new_cases").asc_nulls_first(), F.col("new_deaths").asc_nulls_first()]
    mean = Series(["location"], order).trailing_mean("new_cases", 3)
    return dated_cases(spark, base_dir).select("location", "report_day", "new_cases", mean.alias("trailing_mean_3"))


def cases_weekly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and cases per location and ISO week (starting Monday), with a running total over weeks.

    Reports are summed per week first (partially, before the shuffle), so the
    running window walks one row per week and location.
    """
    week = F.to_date(F.date_trunc("week", F.col("report_day")))
    weekly = dated_cases(spark, base_dir).groupBy("location", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("new_cases").alias("week_cases"),
    )
    running = Series(["location"], ["week_start"]).running_sum("week_cases")
    return weekly.select("location", "week_start", "reports", "week_cases", running.alias("cumulative_cases"))


def cases_weekly_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases of the last seven calendar days per 100,000 people, for each location code and report day.

    Reports of one code and day with equal cases count once. Days without a
    report add nothing. The population is the highest reported for the code;
    without one above 0 there is no incidence.
    """
    daily = dated_cases(spark, base_dir).groupBy("iso_code", "report_day").agg(
        F.sum_distinct("new_cases").alias("day_cases"), F.max("population").alias("population")
    )
    week = Window.partitionBy("iso_code").orderBy(F.unix_date("report_day")).rangeBetween(-6, Window.currentRow)
    people = F.max("population").over(Window.partitionBy("iso_code"))
    weekly = daily.select("iso_code", "report_day", "day_cases", F.sum("day_cases").over(week).alias("week_cases"), people.alias("people"))
    incidence = F.when(F.col("people") > 0, F.col("week_cases") * 100_000 / F.col("people"))
    return weekly.select("iso_code", "report_day", "day_cases", "week_cases", incidence.alias("incidence"))


def location_summary(cases: DataFrame) -> DataFrame:
    """One row per location: reports, total cases, latest day and reports with no day."""
    dated = with_report_day(cases)
    return dated.groupBy("location").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("new_cases").alias("total_new_cases"),
        F.max("report_day").alias("latest_day"),
        F.count_if(F.col("report_day").isNull()).alias("bad_date_rows"),
    )


def covid_location_summary(
    spark: SparkSession,
    base_dir: str,
    table: str = "covid_location_summary",
    quarantine_table: str = "case_report_quarantine",
    location: str | None = None,
) -> DataFrame:
    """The case exploration job.

    Reads the reports with their declared column types, sets rows whose date
    gives no day aside (with their text) in ``quarantine_table``, and writes
    one summary row per location to ``table``; both replace earlier runs by
    pointing the tables at this run's new folders. Returns the summary table.
    """
    root = location or table_path(spark, "covid")
    cases = load_cases(spark, base_dir)
    bad = with_report_day(cases).filter(F.col("report_day").isNull()).drop("report_day")
    replace_table(bad, quarantine_table, f"{root}/{quarantine_table}")
    return replace_table(location_summary(cases), table, f"{root}/{table}")


def read_cases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Case reports delivered as headed CSV, typed by their declared layout."""
    return read_csv(spark, path, schema=schemas.CASE_REPORTS)


# Reference SQL (DuckDB dialect) over the raw tables, used to check the jobs.
REPORT_DAY_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END"
)

CASES_PARSE_DATES_SQL = f"""
SELECT location, date, {REPORT_DAY_SQL} AS report_day, new_cases FROM case_reports
"""

_DATED = f"(SELECT *, {REPORT_DAY_SQL} AS report_day FROM case_reports) WHERE report_day IS NOT NULL"

CASES_LATEST_PER_LOCATION_SQL = f"""
SELECT location, CAST(recency AS INTEGER) AS recency, report_day, new_cases, new_deaths FROM (
  SELECT location, report_day, new_cases, new_deaths,
         row_number() OVER (PARTITION BY location ORDER BY report_day DESC,
                            new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST) AS recency
  FROM {_DATED}) WHERE recency <= 5
"""

CASES_TOTAL_BY_LOCATION_SQL = """
WITH t AS (SELECT location, SUM(new_cases) AS total_new_cases FROM case_reports GROUP BY location)
SELECT CAST(row_number() OVER (ORDER BY total_new_cases DESC NULLS LAST, location) AS INTEGER) AS position,
       location, total_new_cases
FROM t ORDER BY position LIMIT 20
"""

CASES_COUNT_BY_LOCATION_SQL = """
SELECT location, COUNT(*) AS report_rows FROM case_reports GROUP BY location
"""

CASES_DESCRIBE_SQL = """
SELECT 'new_cases' AS column_name, COUNT(new_cases) AS value_count, AVG(new_cases) AS mean,
       STDDEV_SAMP(new_cases) AS stddev, MIN(new_cases) AS min_value, MAX(new_cases) AS max_value
FROM case_reports
UNION ALL
SELECT 'new_deaths', COUNT(new_deaths), AVG(new_deaths), STDDEV_SAMP(new_deaths), MIN(new_deaths), MAX(new_deaths)
FROM case_reports
UNION ALL
SELECT 'population', COUNT(population), AVG(population), STDDEV_SAMP(population),
       CAST(MIN(population) AS DOUBLE), CAST(MAX(population) AS DOUBLE)
FROM case_reports
"""

CASES_RUNNING_TOTAL_SQL = f"""
SELECT location, report_day, new_cases,
       SUM(new_cases) OVER (PARTITION BY location ORDER BY report_day) AS cumulative_cases
FROM {_DATED}
"""

CASES_TRAILING_MEAN_SQL = f"""
SELECT location, report_day, new_cases,
       AVG(new_cases) OVER (PARTITION BY location ORDER BY report_day, new_cases NULLS FIRST,
                            new_deaths NULLS FIRST ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_mean_3
FROM {_DATED}
"""

COVID_LOCATION_SUMMARY_SQL = f"""
SELECT location, COUNT(*) AS report_rows, SUM(new_cases) AS total_new_cases,
       MAX({REPORT_DAY_SQL}) AS latest_day,
       COUNT(*) FILTER (WHERE ({REPORT_DAY_SQL}) IS NULL) AS bad_date_rows
FROM case_reports GROUP BY location
"""

CASE_REPORTS_AS_STORED_SQL = """
SELECT iso_code, continent, location, NULLIF(date, '') AS date, new_cases, new_deaths, population
FROM case_reports
"""

CASES_WEEKLY_ROLLUP_SQL = f"""
WITH w AS (SELECT location, CAST(date_trunc('week', report_day) AS DATE) AS week_start, COUNT(*) AS reports,
                  SUM(new_cases) AS week_cases
           FROM {_DATED} GROUP BY 1, 2)
SELECT location, week_start, reports, week_cases,
       SUM(week_cases) OVER (PARTITION BY location ORDER BY week_start) AS cumulative_cases
FROM w
"""

CASES_WEEKLY_INCIDENCE_SQL = f"""
WITH r AS (SELECT DISTINCT iso_code, report_day, new_cases FROM {_DATED}),
p AS (SELECT iso_code, MAX(population) AS people FROM {_DATED} GROUP BY iso_code),
day AS (SELECT iso_code, report_day, SUM(new_cases) AS day_cases FROM r GROUP BY 1, 2),
week AS (SELECT a.iso_code, a.report_day, a.day_cases, SUM(b.day_cases) AS week_cases
         FROM day a JOIN day b ON a.iso_code = b.iso_code AND b.report_day BETWEEN a.report_day - 6 AND a.report_day
         GROUP BY 1, 2, 3)
SELECT iso_code, report_day, day_cases, week_cases,
       CASE WHEN people > 0 THEN week_cases * 100000 / people END AS incidence
FROM week JOIN p USING (iso_code)
"""
