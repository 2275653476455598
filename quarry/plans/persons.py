"""The person list: SQL basics, NULL cleaning, ranks, sorts, caching and a job join.

Names are matched exactly as stored (case, spaces and accents count) and a
NULL name never matches.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cache import cached
from quarry.operators.edits import pairs_within_two_edits
from quarry.operators.joins import equi_join
from quarry.operators.mapping import map_values
from quarry.operators.ranking import global_rank, positions
from quarry.operators.sql import run_sql
from quarry.session import checkpointed
from quarry.sources.tables import read_table


def load_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person list as stored."""
    return read_table(spark, base_dir, "persons")


def load_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs by name as stored."""
    return read_table(spark, base_dir, "person_jobs")


def cleaned_name(name: str) -> str:
    """A name in composed Unicode form and lower case, with single spaces inside and none at the ends."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def persons_jobs_likely_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of the job list that probably mean a name of the person list: at most two typing errors apart.

    Case, spaces at the ends and doubled spaces play no part. Every spelling as
    stored is listed, repeated ones once.
    """
    names = []
    for table, column in ((load_persons(spark, base_dir), "person_name"), (load_jobs(spark, base_dir), "job_name")):
        distinct = table.select(F.col("Name").alias(column)).dropna().distinct()
        names.append(checkpointed(map_values(distinct, column, cleaned_name, output="cleaned", python_type="string").filter("cleaned <> ''")))
    persons, jobs = names
    pairs = pairs_within_two_edits(persons, jobs, "cleaned")
    matched = pairs.join(persons, F.col("left") == persons["cleaned"]).join(jobs, F.col("right") == jobs["cleaned"])
    return matched.select("person_name", "job_name", "edits")


OLDER_THAN_SQL = "SELECT Name, Age FROM people WHERE Age > :age"
YOUNGER_THAN_SQL = "SELECT * FROM people WHERE Age < :age"
NAMES_SQL = "SELECT Name FROM people"
AGE_COUNTS_SQL = "SELECT Age, COUNT(*) AS people FROM people GROUP BY Age"


def persons_older_than_30(spark: SparkSession, base_dir: str, age: int = 30) -> DataFrame:
    """People strictly older than ``age``; NULL ages fail the test."""
    return run_sql(spark, OLDER_THAN_SQL, {"people": load_persons(spark, base_dir)}, {"age": age})


def persons_younger_than_30(spark: SparkSession, base_dir: str, age: int = 30) -> DataFrame:
    """People strictly younger than ``age``, all columns."""
    return run_sql(spark, YOUNGER_THAN_SQL, {"people": load_persons(spark, base_dir)}, {"age": age})


def persons_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name column of every person row."""
    return run_sql(spark, NAMES_SQL, {"people": load_persons(spark, base_dir)})


def persons_age_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per age; NULL is one group."""
    return run_sql(spark, AGE_COUNTS_SQL, {"people": load_persons(spark, base_dir)})


def persons_jobs_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (person, job) pair sharing a name.

    Spark picks the join strategy: the job list is broadcast while it is
    small, and adaptive execution splits a name that is shared by many rows.
    """
    people, jobs = load_persons(spark, base_dir), load_jobs(spark, base_dir)
    return equi_join(people.select("Name", "Age"), jobs.select("Name", "Job"), "Name").select("Name", "Age", "Job")


def jobs_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: matching (person, job) pairs by name and the age range and mean over them.

    Both sides are reduced to one row per name (and job) before the join, so
    a common name shared by many people and jobs contributes one joined row
    per job instead of every pair.
    """
    people = load_persons(spark, base_dir).filter(F.col("Name").isNotNull())
    jobs = load_jobs(spark, base_dir).filter(F.col("Name").isNotNull())
    per_name = people.groupBy("Name").agg(
        F.count(F.lit(1)).alias("n_people"),
        F.sum("Age").alias("age_sum"),
        F.count("Age").alias("n_ages"),
        F.min("Age").alias("min_age"),
        F.max("Age").alias("max_age"),
    )
    per_job = jobs.groupBy("Name", "Job").agg(F.count(F.lit(1)).alias("n_jobs"))
    pairs = equi_join(per_job, per_name, "Name")
    out = pairs.groupBy("Job").agg(
        F.sum(F.col("n_people") * F.col("n_jobs")).alias("pairs"),
        F.sum(F.col("age_sum") * F.col("n_jobs")).alias("_age_total"),
        F.sum(F.col("n_ages") * F.col("n_jobs")).alias("_ages"),
        F.min("min_age").alias("min_age"),
        F.max("max_age").alias("max_age"),
    )
    mean = F.try_divide(F.col("_age_total").cast("double"), F.col("_ages").cast("double"))
    return out.select("Job", "pairs", mean.alias("mean_age"), "min_age", "max_age")


def persons_age_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person ranked by age over the whole list; NULL ages first, ties share a rank."""
    people = load_persons(spark, base_dir).select("Name", "Age")
    return global_rank(people, "Age", "age_rank", descending=False, nulls_first=True)


def persons_sort_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """The list sorted youngest first, NULL ages first, with positions 1..n."""
    people = load_persons(spark, base_dir).select("Name", "Age")
    return positions(people, [F.col("Age").asc_nulls_first()])


def persons_sort_by_age_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The list sorted oldest first, NULL ages last, with positions 1..n."""
    people = load_persons(spark, base_dir).select("Name", "Age")
    return positions(people, [F.col("Age").desc_nulls_last()])


def persons_dropna_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with no missing value in any column."""
    return load_persons(spark, base_dir).dropna(how="any")


def persons_dropna_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose age is present; NULL names are kept."""
    return load_persons(spark, base_dir).dropna(subset=["Age"])


def persons_fillna_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing numbers become 0; text columns are left alone."""
    return load_persons(spark, base_dir).fillna(0)


def persons_fillna_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ages become 0 and missing names 'Unknown'."""
    return load_persons(spark, base_dir).fillna({"Age": 0, "Name": "Unknown"})


def persons_repartition(spark: SparkSession, base_dir: str, partitions: int = 4) -> DataFrame:
    """The list spread round-robin over ``partitions`` partitions, rows unchanged."""
    return load_persons(spark, base_dir).repartition(partitions)


def persons_cache_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the list in memory while several queries reuse it, then release it.

    The first count fills the cache; the age counts and the adult count are
    served from it. Returns the person rows, unchanged.
    """
    people = load_persons(spark, base_dir)
    with cached(people) as p:
        p.count()
        p.groupBy("Age").count().count()
        p.filter(F.col("Age") > 30).count()
    return people


def persons_sql_basics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL basics job as a report: one figure per step, each of which depends on what the step does.

    Names the list as a view, keeps it in memory while the filters,
    projection, age counts, job join, NULL cleaning and rank run on it, and
    repartitions it. Pairs of people and jobs are counted from the counts per
    name. The report is checkpointed before the cache is released.
    """
    people = load_persons(spark, base_dir).select("Name", "Age")
    jobs = load_jobs(spark, base_dir).groupBy("Name").agg(F.count("*").alias("jobs"))
    with cached(people) as p:
        views = {"people": p}
        filled = p.fillna({"Age": 0, "Name": "Unknown"})
        per_name = p.groupBy("Name").agg(F.count("*").alias("people"))
        steps = {
            "older_than_30": (run_sql(spark, OLDER_THAN_SQL, views, {"age": 30}), F.count("*")),
            "younger_than_30": (run_sql(spark, YOUNGER_THAN_SQL, views, {"age": 30}), F.count("*")),
            "distinct_names": (run_sql(spark, NAMES_SQL, views), F.count_distinct("Name")),
            "age_groups": (run_sql(spark, AGE_COUNTS_SQL, views), F.count("*")),
            "job_pairs": (equi_join(per_name, jobs, "Name"), F.sum(F.col("people") * F.col("jobs"))),
            "dropna_any": (p.dropna(how="any"), F.count("*")),
            "dropna_age": (p.dropna(subset=["Age"]), F.count("*")),
            "unknown_names": (filled, F.count_if(F.col("Name") == "Unknown")),
            "zero_ages": (filled, F.count_if(F.col("Age") == 0)),
            "highest_rank": (global_rank(p, "Age", "age_rank"), F.max("age_rank")),
            "partitions": (p.repartition(4).select(F.spark_partition_id().alias("part")), F.count_distinct("part")),
        }
        parts = [df.agg(figure.cast("long").alias("value")).select(F.lit(name).alias("step"), "value") for name, (df, figure) in steps.items()]
        report = checkpointed(reduce(DataFrame.unionByName, parts))
    return report


# Reference SQL (DuckDB dialect) over the raw tables, used to check the jobs.
PERSONS_OLDER_THAN_30_SQL = "SELECT Name, Age FROM persons WHERE Age > 30"
PERSONS_YOUNGER_THAN_30_SQL = "SELECT * FROM persons WHERE Age < 30"
PERSONS_NAMES_SQL = "SELECT Name FROM persons"
PERSONS_AGE_COUNTS_SQL = "SELECT Age, COUNT(*) AS people FROM persons GROUP BY Age"
PERSONS_JOBS_JOIN_SQL = "SELECT p.Name, p.Age, j.Job FROM persons p JOIN person_jobs j ON p.Name = j.Name"
PERSONS_AGE_RANK_SQL = """
SELECT Name, Age, CAST(rank() OVER (ORDER BY Age NULLS FIRST) AS INTEGER) AS age_rank FROM persons
"""
PERSONS_SORT_BY_AGE_SQL = """
SELECT row_number() OVER (ORDER BY Age NULLS FIRST, Name NULLS FIRST) AS position, Name, Age FROM persons
"""
PERSONS_SORT_BY_AGE_DESC_SQL = """
SELECT row_number() OVER (ORDER BY Age DESC NULLS LAST, Name NULLS FIRST) AS position, Name, Age FROM persons
"""
PERSONS_DROPNA_ANY_SQL = "SELECT * FROM persons WHERE person_id IS NOT NULL AND Name IS NOT NULL AND Age IS NOT NULL"
PERSONS_DROPNA_AGE_SQL = "SELECT * FROM persons WHERE Age IS NOT NULL"
PERSONS_FILLNA_ZERO_SQL = "SELECT person_id, Name, COALESCE(Age, 0) AS Age FROM persons"
PERSONS_FILLNA_DEFAULTS_SQL = "SELECT person_id, COALESCE(Name, 'Unknown') AS Name, COALESCE(Age, 0) AS Age FROM persons"
PERSONS_AS_STORED_SQL = "SELECT * FROM persons"
JOBS_AGE_PROFILE_SQL = """
SELECT j.Job, COUNT(*) AS pairs, AVG(p.Age) AS mean_age, MIN(p.Age) AS min_age, MAX(p.Age) AS max_age
FROM persons p JOIN person_jobs j ON p.Name = j.Name GROUP BY j.Job
"""
